"""Publish records while an archiver and the live analysis read the topics, and reconcile their counts.

Topics are Kafka's, or else a message log in files that publishing goes on
with.  Both readers start at the tail, so older messages never count.  Each
step can be stopped at any point: the same ``root`` goes on from there.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordline.operators.joins import sized_broadcast
from recordline.operators.sequence import write_sequenced
from recordline.schema import MESSAGE_COLUMNS, ZONE_LABELS, ZONE_TOPICS
from recordline.session import path_exists
from recordline.sinks.topics import write_to_kafka
from recordline.sources.messages import kafka_stream, message_log, message_stream
from recordline.streaming import live as L
from recordline.streaming import subscription as S

COUNTS = ("published", "archived", "rejected", "counted")


def place_in_log(messages: DataFrame, ends: DataFrame, scratch: str) -> DataFrame:
    """Give keyed messages a partition by their key and the offsets that follow ``ends``.

    ``ends`` has the greatest offset of every partition, ``_end``.  A topic
    without any gets one partition.
    """
    partitions = ends.groupBy("topic").agg((F.max("partition") + 1).alias("_n"))
    dealt = messages.join(sized_broadcast(partitions), "topic", "left").withColumn(
        "partition", F.pmod(F.xxhash64("key"), F.coalesce("_n", F.lit(1))).cast("int")
    )
    write_sequenced(dealt.drop("_n"), ["topic", "partition", "key", "value"], f"{scratch}/ordered", f"{scratch}/unnumbered")
    rows = messages.sparkSession.read.parquet(f"{scratch}/ordered")
    first = rows.groupBy("topic", "partition").agg(F.min("seq").alias("_first"))
    begins = first.join(ends, ["topic", "partition"], "left").select(
        "topic", "partition", (F.coalesce("_end", F.lit(-1)) + 1 - F.col("_first")).alias("_shift")
    )
    return rows.join(sized_broadcast(begins), ["topic", "partition"]).select(
        "key",
        "value",
        "topic",
        "partition",
        (F.col("seq") + F.col("_shift")).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


@dataclass
class Topics:
    """The topics to publish to and to read from the tail: brokers', or a log of files under ``root``."""

    spark: SparkSession
    base_dir: str
    root: str
    brokers: str | None = None

    def stream(self) -> DataFrame:
        if self.brokers:
            return kafka_stream(self.spark, self.brokers, ZONE_TOPICS)
        folder = f"{self.root}/published"
        if not path_exists(self.spark, folder):
            message_log(self.spark, self.base_dir, decoding=False).limit(0).write.parquet(folder)
        both = L.log_stream(self.spark, self.base_dir).unionByName(message_stream(self.spark, folder))
        return L.from_tail(both, self._ends())

    def _ends(self) -> DataFrame:
        return L.recorded_end_offsets(self.spark, message_log(self.spark, self.base_dir, decoding=False), self.root)

    def publish(self, messages: DataFrame) -> None:
        """Publish ``topic, key, value`` rows, unless an earlier start has."""
        tally = f"{self.root}/tally"
        if path_exists(self.spark, f"{tally}/_SUCCESS"):
            return
        if self.brokers:
            counts = write_to_kafka(messages, self.brokers)
        else:
            folder = f"{self.root}/published"
            if self.spark.read.parquet(folder).isEmpty():  # a start that stopped before its tally may have published
                placed = place_in_log(messages, self._ends(), f"{self.root}/placing")
                placed.select(*MESSAGE_COLUMNS).write.mode("append").parquet(folder)
            found = dict(self.spark.read.parquet(folder).groupBy("topic").count().collect())
            counts = {zone: found.get(topic, 0) for topic, zone in zip(ZONE_TOPICS, ZONE_LABELS, strict=True)}
        rows = [(topic, int(counts[zone])) for topic, zone in zip(ZONE_TOPICS, ZONE_LABELS, strict=True)]
        self.spark.createDataFrame(rows, "topic string, published long").write.mode("overwrite").parquet(tally)

    def published(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/tally")


def _caught_up(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.processAllAvailable()


def publish_and_read(topics: Topics, messages: DataFrame, run_id: str, subscriber: str) -> DataFrame:
    """Start both readers, publish, wait until they have read everything, and return the counts per zone topic."""
    spark = topics.spark
    archive = f"{topics.root}/{S.group_name(spark, run_id, subscriber)}"
    archiver = S.archive_subscription(spark, topics.stream(), archive, run_id, repeats_possible=not topics.brokers)
    job = L.LiveJob(spark, {"archiver": archiver})
    try:
        job.queries |= L.start_live_job(spark, topics.stream(), f"{topics.root}/live").queries
        _caught_up(list(job.queries.values()))  # each reader stands at the tail before anything is published
        topics.publish(messages)
        _caught_up(list(job.queries.values()))
    finally:
        job.stop()

    def per_topic(part: str, name: str) -> DataFrame:
        if not path_exists(spark, f"{archive}/{part}"):
            return spark.createDataFrame([], f"topic string, {name} long")
        return spark.read.parquet(f"{archive}/{part}").groupBy("topic").agg(F.count(F.lit(1)).alias(name))

    counted = spark.table(L.ZONE_QUERY).groupBy(F.col("topic_destino").alias("topic"))
    report = topics.published()
    for found in (per_topic("index", "archived"), per_topic("quarantine", "rejected"), counted.agg(F.sum("total_registros").alias("counted"))):
        report = report.join(F.broadcast(found), "topic", "left")  # one row per topic
    return report.select("topic", *(F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS))
