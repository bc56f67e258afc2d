"""A Merkle manifest of a dataset: one digest for all rows, and for each row the proof that it is part of it.

Rows become leaves of one tree per ``lang``, ordered by ``doc_id``; the trees'
roots are the leaves of the tree above them.  On every level an equijoin
brings each node the siblings at its computed indices, and the node in the
first slot of a run emits the parent.  A level is written before the next one
starts, and holds an eighth of the nodes below it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordline.operators.joins import sized_broadcast
from recordline.operators.sequence import write_sequenced
from recordline.session import work_path

ARITY = 8
#: What a leaf covers, in this order.
COVERED = ("doc_id", "source", "lang", "n_chars", "text")


def _joined(digests: Column) -> Column:
    return F.aggregate(digests, F.lit(b""), lambda all_, d: F.concat(all_, d))


def hash_of(digests: Column) -> Column:
    """SHA-256 of digests laid end to end as lower-case hex text."""
    return F.unhex(F.sha2(F.lower(F.hex(digests)), 256))


def leaf_digest(**replaced: Column) -> Column:
    """Digest of a row's covered columns, each with its length before it; ``replaced`` stands in for columns."""
    parts = []
    for name in COVERED:
        value = replaced.get(name, F.col(name)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _indices(at: Column, arity: int) -> Column:
    """Indices of a node's run: its own and its possible siblings'."""
    if arity == 2:
        return F.array(at, at.bitwiseXOR(F.lit(1)))
    slot = F.pmod(at, F.lit(arity))
    return F.array(at, *(at - slot + F.pmod(slot + shift, F.lit(arity)) for shift in range(1, arity)))


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """``tree, at`` with the node's own ``digest``, those ``before`` and ``after`` it in its run, and whether it is ``last``.

    A node without siblings in the first place is its tree's root.
    """
    wanted = nodes.select("tree", "at", F.explode(_indices(F.col("at"), arity)).alias("other"))
    found = wanted.join(nodes.select("tree", F.col("at").alias("other"), "digest"), ["tree", "other"])
    run = found.groupBy("tree", "at").agg(F.array_sort(F.collect_list(F.struct("other", "digest"))).alias("run"))

    def digests(keep) -> Column:
        return _joined(F.filter("run", lambda n: keep(n["other"]))["digest"])

    at = F.col("at")
    return run.select(
        "tree",
        "at",
        digests(lambda other: other == at).alias("digest"),
        digests(lambda other: other < at).alias("before"),
        digests(lambda other: other > at).alias("after"),
        ((at == 0) & (F.size("run") == 1)).alias("last"),
    )


def _grow(leaves: DataFrame, folder: str, arity: int) -> tuple[DataFrame, DataFrame]:
    """Build the trees over ``tree, at, digest``.

    Returns the roots (``tree, root``) and, per leaf, ``path``: the digests
    before and after it on every level from the bottom up.
    """
    spark, nodes, levels = leaves.sparkSession, leaves, []
    while not levels or not nodes.isEmpty():
        here = f"{folder}/level={len(levels)}"
        _with_siblings(nodes, arity).write.parquet(here)
        levels.append(spark.read.parquet(here))
        emitting = levels[-1].filter(~F.col("last") & (F.col("at") % arity == 0))
        nodes = emitting.select(
            "tree", F.floor(F.col("at") / arity).alias("at"), hash_of(F.concat("before", "digest", "after")).alias("digest")
        )
    roots = levels[0].filter("last")
    for level in levels[1:]:
        roots = roots.unionByName(level.filter("last"))
    none = F.array().cast("array<struct<before:binary,after:binary>>")
    paths = None
    for level in reversed(levels):
        own = F.when(F.col("last"), none).otherwise(F.array(F.struct("before", "after")))
        rows = level.select("tree", "at", own.alias("path"), F.floor(F.col("at") / arity).alias("parent"))
        if paths is not None:
            above = paths.select("tree", F.col("at").alias("parent"), F.col("path").alias("above"))
            rows = rows.join(above, ["tree", "parent"], "left").withColumn("path", F.concat("path", F.coalesce("above", none)))
        paths = rows.select("tree", "at", "path")
    return roots.select("tree", F.col("digest").alias("root")), paths


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest gives with the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, s: hash_of(F.concat(s["before"], node, s["after"])))


def proof_digest(path: Column) -> Column:
    """Digest of all siblings on a path, from the bottom up and from left to right."""
    return hash_of(F.aggregate(path, F.lit(b""), lambda all_, s: F.concat(all_, s["before"], s["after"])))


def build(docs: DataFrame, keep: tuple[str, ...] = (), arity: int = ARITY) -> DataFrame:
    """One row per row of ``docs``: the ``keep`` columns, ``leaf``, ``subroot`` (of its ``lang``), ``root`` and ``path``.

    Digests are bytes.  ``fold`` over a row's path gives the root, as long as
    the row is what it was.  A null in a covered column is told apart from
    an empty text; rows without ``lang`` have a tree of their own, which comes
    first.  Rows that share an id stand in the order of their digests, so
    repeated rows are leaves like others.  No rows give no result.
    """
    spark = docs.sparkSession
    folder = work_path(spark, "manifest", unique=True)
    rows = docs.select(F.struct(F.lit(0).alias("_"), *keep).alias("row"), "lang", "doc_id", leaf_digest().alias("leaf"))
    write_sequenced(rows, ["lang", "doc_id", "leaf"], f"{folder}/rows", f"{folder}/unnumbered")
    rows = spark.read.parquet(f"{folder}/rows")
    # a tree is known by the number of its first row, so trees are ordered as their languages are
    trees = sized_broadcast(rows.groupBy("lang").agg(F.min("seq").alias("tree")).withColumnRenamed("lang", "tree_lang"))
    rows = rows.join(trees, F.col("lang").eqNullSafe(F.col("tree_lang"))).select(
        "row", "leaf", "tree", (F.col("seq") - F.col("tree")).alias("at")
    )
    subroots, paths = _grow(rows.select("tree", "at", F.col("leaf").alias("digest")), f"{folder}/rows_tree", arity)
    write_sequenced(subroots, ["tree"], f"{folder}/subroots", f"{folder}/subroots_unnumbered")
    subroots = spark.read.parquet(f"{folder}/subroots").withColumnRenamed("seq", "at")
    top, above = _grow(
        subroots.select(F.lit(0).alias("tree"), "at", F.col("root").alias("digest")), f"{folder}/languages_tree", arity
    )
    upper = (
        subroots.withColumnRenamed("root", "subroot")
        .join(above.select("at", F.col("path").alias("above")), "at")
        .join(F.broadcast(top.select("root")), how="cross")  # a single row
        .drop("at")
    )
    return (
        rows.join(paths, ["tree", "at"])
        .join(sized_broadcast(upper), "tree")
        .select("row.*", "leaf", "subroot", "root", F.concat("path", "above").alias("path"))
        .drop("_")
    )
