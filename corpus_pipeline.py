"""Prepare a corpus for training: drop toxic documents, copies and leaked benchmark items, then pack the rest.

Each stage reads what its predecessor kept, written as Parquet, and all but
the last return documents with all their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordline.llm import decontamination, exact_copies, packing, shingle_join, toxicity
from recordline.session import table_path, work_path


def _rows(spark: SparkSession, docs: DataFrame, nulls_first: bool = False) -> DataFrame:
    """Each row as ``document``, with its ``text`` and a ``doc_id`` that no other row has.

    Where ids are missing or repeated, rows are numbered in the order of their
    ids and written, so that every later read sees the same numbers.
    """
    document = F.struct(*docs.columns).alias("document")
    if docs.groupBy("doc_id").count().filter("count > 1 or doc_id is null").isEmpty():
        return docs.select("doc_id", "text", document)
    by_id = F.asc_nulls_first("document.doc_id") if nulls_first else F.asc_nulls_last("document.doc_id")
    numbered = docs.select(document).orderBy(by_id, F.rand(0)).select(F.monotonically_increasing_id().alias("doc_id"), "document")
    folder = work_path(spark, "numbered_rows", unique=True)
    numbered.write.parquet(folder)
    return spark.read.parquet(folder).select("doc_id", "document.text", "document")


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents of ``rows`` whose number is not in ``dropped``."""
    return rows.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select("document.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents below the toxicity threshold."""
    model = toxicity.fit(docs, spark.read.parquet(table_path(folder, "labels")))
    scored = toxicity.score_documents(docs.select("text", F.struct(*docs.columns).alias("document")), model)
    return scored.filter(F.col("toxicity.score") < toxicity.THRESHOLD).select("document.*")


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of identical texts."""
    rows = _rows(spark, docs, nulls_first=True)  # the last row stays, and one with an id if there is any
    return _without(rows, exact_copies.find_copies(rows).filter("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of similar texts: the one with the smallest id."""
    rows = _rows(spark, docs)
    return _without(rows, shingle_join.similar_groups(rows).filter("doc_id != component_id"))


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str, least_words: int = decontamination.MIN_WORDS) -> DataFrame:
    """Documents that contain no benchmark item of ``least_words`` or more words; shorter ones occur by chance."""
    rows, benchmark = _rows(spark, docs), spark.read.parquet(table_path(folder, "benchmark"))
    long_enough = F.size(F.regexp_extract_all("text", F.lit(decontamination.WORD), F.lit(0))) >= least_words
    return _without(rows, decontamination.find_leaks(rows, benchmark.filter(long_enough)))


def pack_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of the documents in sequences of equal length."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_leaks),
    ("packing", pack_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``."""
    out = work_path(spark, "corpus", unique=True)
    docs = spark.read.parquet(table_path(folder, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
