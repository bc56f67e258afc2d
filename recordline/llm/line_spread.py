"""Remove lines that many sites share, such as menus, notices and licence texts.

Each line hash gets a HyperLogLog sketch of the sites it occurs on.  Sketches
merge, so a site that repeats a line a million times adds one small sketch per
task.  Where the estimate lies too near the threshold to be sure, the distinct
sites are counted exactly.

Longer lines do not recur by chance, so few sites are enough for them if the
documents around them differ.  Lines that few sites share because they hold
copies of one document stay: without them no copy would keep its text.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordline.session import work_path

MIN_SITES = 10
#: Sites that are enough for a line of ``PASSAGE_CHARS`` in unlike documents; on three, most shared lines are copies'.
PASSAGE_SITES = 4
PASSAGE_CHARS = 20
UNLIKE = 0.75  # unlike documents per site that a passage needs
#: What tells documents apart, also those that share an id.
ROW = ("doc_id", "text_hash")
SKETCH_BITS = 12  # a sketch errs by about 1.04 / 2**(bits / 2)


#: White space that is not already one plain blank; a lone blank needs no replacement.
UNEVEN = r"\s{2,}|[^\S ]"


def _key(line: Column) -> Column:
    """Two hashes of a line without its outer white space, and whether it is long; null for a blank line."""
    bare = F.trim(F.regexp_replace(line, UNEVEN, " "))
    long = F.length(bare) >= PASSAGE_CHARS
    return F.when(bare != "", F.struct(F.xxhash64(bare).alias("a"), F.hash(bare).alias("b"), long.alias("long")))


def hashed_lines(docs: DataFrame, site: str = "source") -> DataFrame:
    """Every line that is not blank: its document (``ROW``), ``site``, its place ``at`` in the text, and its hash ``line``."""
    lines = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.col(site).cast("string").alias("site"),
        F.posexplode(F.split("text", "\n")).alias("at", "line"),
    )
    return lines.withColumn("line", _key(F.col("line"))).filter("line is not null")


def site_sketches(lines: DataFrame) -> DataFrame:
    """``line`` hash and mergeable ``sketch`` of its sites; keep one table per crawl to merge them later."""
    return lines.filter("site is not null").groupBy("line").agg(F.hll_sketch_agg("site", SKETCH_BITS).alias("sketch"))


def site_estimates(sketches: DataFrame) -> DataFrame:
    """``line`` hash and about how many ``sites`` it occurs on."""
    return sketches.groupBy("line").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("sites"))


def _margin(min_sites: int) -> float:
    return max(1.0, 4 * 1.04 / math.sqrt(2**SKETCH_BITS) * min_sites)


def widespread_lines(lines: DataFrame, estimates: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes of lines on at least ``min_sites`` sites: by estimate, or exactly where it is close."""
    margin = _margin(min_sites)
    sure = estimates.filter(F.col("sites") > min_sites + margin).select("line")
    close = estimates.filter(F.abs(F.col("sites") - min_sites) <= margin).select("line")
    exact = (
        lines.select("site", "line")
        .join(close, "line", "left_semi")
        .distinct()
        .groupBy("line")
        .agg(F.count("site").alias("sites"))
    )
    return sure.union(exact.filter(F.col("sites") >= min_sites).select("line"))


def repeated_passages(
    lines: DataFrame, estimates: DataFrame, min_sites: int = MIN_SITES, passage_sites: int = PASSAGE_SITES
) -> DataFrame:
    """Hashes of long lines on ``passage_sites`` to ``min_sites`` sites whose documents are unlike.

    Copies mostly agree in their lines with the lowest and the highest hash,
    unlike documents don't.
    """
    few = estimates.filter(F.col("line.long") & F.col("sites").between(passage_sites - 1, min_sites + _margin(min_sites)))
    carriers = lines.filter("site is not null").join(few.select("line"), "line", "left_semi").select(*ROW, "site", "line")
    ends = lines.groupBy(*ROW).agg(F.min("line.a").alias("low"), F.max("line.a").alias("high"))
    own = F.col("line.a")
    return (
        carriers.join(ends, [*ROW])
        .select(
            "line",
            "site",
            F.when(F.col("low") == own, F.col("high")).otherwise(F.col("low")).alias("low"),
            F.when(F.col("high") == own, F.col("low")).otherwise(F.col("high")).alias("high"),
        )
        .groupBy("line")
        .agg(*(F.count_distinct(name).alias(name) for name in ("site", "low", "high")))
        .filter(F.col("site") >= passage_sites)
        .filter(F.greatest("low", "high") >= F.greatest(F.lit(passage_sites), UNLIKE * F.col("site")))
        .select("line")
    )


def remove_widespread_lines(
    docs: DataFrame, min_sites: int = MIN_SITES, site: str = "source", passage_sites: int = PASSAGE_SITES
) -> DataFrame:
    """Each document without the lines that ``min_sites`` or more sites share.

    Lines of at least ``PASSAGE_CHARS`` characters go from ``passage_sites``
    sites on if the documents that hold them are otherwise unlike.

    Reads ``doc_id``, ``text`` and the site column.  Lines are compared
    without outer or repeated white space; blank lines stay.  Rows without a
    site lend no spread but lose widespread lines too.  Rows that share an id
    are judged each on its own.  A null text stays
    null, and a row without an id keeps its text.  Returns ``doc_id``,
    ``text``, ``n_lines`` and ``n_removed``, one row per input row.
    """
    spark = docs.sparkSession
    folder = work_path(spark, "line_spread", unique=True)
    hashed_lines(docs, site).write.parquet(f"{folder}/lines")
    lines = spark.read.parquet(f"{folder}/lines")
    site_sketches(lines).write.parquet(f"{folder}/sketches")
    estimates = site_estimates(spark.read.parquet(f"{folder}/sketches"))
    estimates.filter(F.col("sites") >= min(passage_sites, min_sites) - 1).write.parquet(f"{folder}/estimates")
    estimates = spark.read.parquet(f"{folder}/estimates")
    widespread = widespread_lines(lines, estimates, min_sites).union(
        repeated_passages(lines, estimates, min_sites, passage_sites)
    )
    dropped = (
        lines.select(*ROW, "at", "line")
        .join(widespread, "line", "left_semi")
        .groupBy(*ROW)
        .agg(F.collect_set("at").alias("dropped"))
    )
    kept = F.filter(F.split("text", "\n"), lambda line, at: ~F.array_contains("dropped", at))
    return (
        docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
        .join(dropped, [*ROW], "left")
        .select(
            "doc_id",
            F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
            F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"),
            F.coalesce(F.size("dropped"), F.lit(0)).alias("n_removed"),
        )
    )
