"""The corpus operators applied to a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordline.llm import (
    decontamination,
    exact_copies,
    line_spread,
    packing,
    personal_data,
    pieces,
    secrets,
    shards,
    shingle_join,
    toxicity,
)
from recordline.session import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that many sources share."""
    return line_spread.remove_widespread_lines(_table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Mail and network addresses, payment cards and phone numbers in documents."""
    return personal_data.find_personal_data(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents dealt to 40 shards of near-equal bytes."""
    return shards.shard_documents(_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out quarter."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, _table(spark, folder, "labels"))
    return toxicity.score_documents(docs, model).select(
        "doc_id",
        toxicity.held_out(F.col("doc_id")).alias("held_out"),
        "toxicity.score",
        (F.col("toxicity.score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        "toxicity.passages",
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their five-word shingles."""
    return shingle_join.similar_groups(_table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in documents."""
    return secrets.scan_secrets(_table(spark, folder, "documents"))


def identical_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with identical text, and the one of each that stays."""
    return exact_copies.find_copies(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents as token pieces in sequences of 2,048 ids."""
    return packing.pack(_table(spark, folder, "documents")).drop("ids")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    rows = pieces.encode(_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "ids")
    return pieces.decode(rows).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
