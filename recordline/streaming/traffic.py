"""Messages, refused messages and bytes per topic and hour of sending, kept current by a stream.

A message counts in the hour of its own timestamp, however late it arrives,
and once, however often its position is delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordline.operators import decode as D
from recordline.schema import POSITION, ZONE_TOPICS
from recordline.session import latest_batch, remove_own_path
from recordline.sources.messages import on_topics, spread
from recordline.streaming.handled import HandledPositions

TRAFFIC_QUERY = "trafico_por_hora"
TRAFFIC = "topic string, hour timestamp, messages bigint, rejected bigint, value_bytes bigint"
COUNTS = ("messages", "rejected", "value_bytes")


def measured(messages: DataFrame) -> DataFrame:
    """Distinct zone-topic positions with their hour, whether they are refused, and their bytes; payloads stay behind."""
    zone = D.classify_messages(messages.filter(on_topics(ZONE_TOPICS)).select(*POSITION, "timestamp", "value"))
    hour = F.timestamp_seconds(F.floor(F.unix_micros("timestamp") / F.lit(3_600_000_000)) * 3600)
    return zone.select(
        *POSITION,
        hour.alias("hour"),
        (~F.col(D.ACCEPTED)).cast("long").alias("rejected"),
        F.coalesce(F.octet_length("value"), F.lit(0)).cast("long").alias("value_bytes"),
    ).distinct()


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy("topic", "hour").agg(*(F.sum(c).alias(c) for c in COUNTS))


def traffic_table(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """The table as of the last complete batch (below ``before``)."""
    batch = latest_batch(spark, f"{root}/table", before)
    if batch is None:
        return spark.createDataFrame([], TRAFFIC)
    return spark.read.schema(TRAFFIC).parquet(f"{root}/table/batch_id={batch}")


def start_hourly_traffic(spark: SparkSession, messages: DataFrame, root: str, trigger: dict | None = None):
    """Start the query; its table is the view ``TRAFFIC_QUERY``, also after a restart without new input.

    ``root`` holds the table, the positions counted so far and the checkpoint.
    """
    handled, written = HandledPositions(spark, f"{root}/handled"), []

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rows = measured(spread(batch)).persist()
        try:
            new = _summed(handled.unseen(rows, batch_id).withColumn("messages", F.lit(1)))
            path = f"{root}/table/batch_id={batch_id}"
            _summed(traffic_table(spark, root, batch_id).unionByName(new)).write.mode("overwrite").parquet(path)
            handled.add(rows, batch_id)
        finally:
            rows.unpersist()
        traffic_table(spark, root).createOrReplaceTempView(TRAFFIC_QUERY)
        written.append(path)
        if len(written) > 2:  # readers may still hold the one before
            remove_own_path(spark, written.pop(0))

    traffic_table(spark, root).createOrReplaceTempView(TRAFFIC_QUERY)
    w = messages.writeStream.foreachBatch(on_batch).option("checkpointLocation", f"{root}/checkpoint")
    if trigger:
        w = w.trigger(**trigger)
    return w.start()
