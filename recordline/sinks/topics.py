"""Writing keyed messages to the topic named in each row.

With Kafka, the connector routes each row by its ``topic`` column.  Offline,
messages land in a Parquet folder partitioned by topic, which
``sources.messages.message_stream`` can replay.  Either way a per-topic
tally of what was written is observed during the write itself, without a
second pass over the data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from recordline.schema import ZONE_LABELS, ZONE_TOPICS


def _observed(messages: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(f"{name}_{uuid.uuid4().hex[:8]}")
    tally = [F.count_if(F.col("topic") == t).alias(z) for t, z in zip(ZONE_TOPICS, ZONE_LABELS)]
    return messages.observe(obs, *tally, F.count(F.lit(1)).alias("total")), obs


def write_to_topic_folders(
    messages: DataFrame, path: str, mode: str = "append", extra: tuple[str, ...] = ()
) -> dict[str, int]:
    """Write ``topic, key, value`` rows under ``path/topic=<name>/``; return the per-topic tally.

    ``extra`` columns (lineage such as the source row's key) are written too.
    """
    df, obs = _observed(messages.select("topic", "key", "value", *extra), "published")
    df.write.mode(mode).partitionBy("topic").parquet(path)
    return dict(obs.get)


def write_to_kafka(messages: DataFrame, bootstrap_servers: str, options: dict[str, str] | None = None) -> dict[str, int]:
    """Publish ``topic, key, value`` rows with the Kafka connector; return the per-topic tally."""
    df, obs = _observed(messages.select("topic", "key", "value"), "published")
    w = df.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    w.save()
    return dict(obs.get)
