"""The message log as a batch table or as a stream.

A message has the envelope of ``schema.MESSAGE_SCHEMA``: key and value bytes,
topic, partition, offset, timestamp.  Three places deliver it:

* a Kafka cluster (``kafka_stream``), subscribing to a list of topics;
* a folder of Parquet files with the same columns, read as a stream
  (``message_stream``), for offline replay of an exported log;
* the same folder or file read as a batch table (``message_log``).

Every later operator takes a DataFrame of messages and does not care which.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordline.schema import MESSAGE_COLUMNS, MESSAGE_SCHEMA, ZONE_TOPICS
from recordline.session import table_path


def on_topics(topics: Iterable[str] = ZONE_TOPICS) -> Column:
    """Exact, case-sensitive topic filter; pushed down to the Parquet scan."""
    return F.col("topic").isin(list(topics))


def spread(scan: DataFrame) -> DataFrame:
    """Spread a table scan that yields fewer splits than the cluster has cores.

    Payload decoding is CPU-bound.  A log stored as a few large row groups
    scans in a handful of tasks, so it is dealt round-robin over the default
    parallelism first.  A large log already has more splits than cores and
    is left alone, so no shuffle is added at scale.  Call it on a plain scan
    only: counting the splits of a plan with a shuffle would run the shuffle.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    if scan.rdd.getNumPartitions() < cores:
        return scan.repartition(cores)
    return scan


def message_log(
    spark: SparkSession, base_dir: str, name: str = "topic_messages", decoding: bool = True
) -> DataFrame:
    """The exported message log as a batch table with the fixed envelope.

    ``decoding=False`` marks jobs that never parse payloads (tallies,
    positions); they read the scan as it is.
    """
    df = spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(base_dir, name)).select(*MESSAGE_COLUMNS)
    return spread(df) if decoding else df


def zone_messages(spark: SparkSession, base_dir: str, topics: Iterable[str] = ZONE_TOPICS) -> DataFrame:
    """Messages of the subscribed topics, every column unchanged, repeats kept."""
    return message_log(spark, base_dir).filter(on_topics(topics))


def message_stream(
    spark: SparkSession,
    path: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A folder of Parquet message files read as an unbounded table.

    New files that land in ``path`` become new micro-batches; the schema is
    fixed on read, never inferred.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path).select(*MESSAGE_COLUMNS)


def kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: Iterable[str] = ZONE_TOPICS,
    starting_offsets: str = "latest",
    fail_on_data_loss: bool = False,
    max_offsets_per_trigger: int | None = None,
    extra_options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to several Kafka topics as one unbounded table.

    ``starting_offsets="latest"`` makes a new query start at the tail and
    skip history; a query restarted from its checkpoint resumes where it
    stopped.  ``max_offsets_per_trigger`` caps the messages per micro-batch.
    Needs the Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", str(fail_on_data_loss).lower())
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (extra_options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*MESSAGE_COLUMNS)
