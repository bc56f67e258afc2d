"""Operators keyed by message position or by person.

A position (topic, partition, offset) identifies a message; rows sharing one
are copies written twice by an at-least-once export.  A person is
(demo_id, id_persona): ids restart per run, so runs are never merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordline.functions import payload as P
from recordline.operators import decode as D
from recordline.schema import DEFAULT_RUN_ID, FIELD_NAMES, MESSAGE_COLUMNS, POSITION, ZONE_TOPICS
from recordline.sources.messages import on_topics


def dedupe_replayed_positions(messages: DataFrame) -> DataFrame:
    """One row per distinct position, all columns unchanged (idempotent)."""
    return D.distinct_positions(messages.select(*MESSAGE_COLUMNS))


def write_log_table(messages: DataFrame, path: str) -> None:
    """Write a message log as a Parquet table partitioned by topic."""
    messages.write.mode("overwrite").partitionBy("topic").parquet(path)


def producer_retry_duplicates(messages: DataFrame) -> DataFrame:
    """Groups of identical (key, value) bytes at more than one offset of one partition.

    Values are told apart by their SHA-256 digests, so no payload is shuffled.
    """
    digest = F.unhex(F.sha2("value", 256)).alias("digest")
    pos = messages.filter(F.col("key").isNotNull() & F.col("value").isNotNull()).select(*POSITION, "key", digest)
    return (
        pos.groupBy("topic", "partition", "key", "digest")
        .agg(F.min("offset").alias("first_offset"), F.count_distinct("offset").alias("copies"))
        .filter(F.col("copies") > 1)
        .select("topic", "partition", "key", "first_offset", "copies")
    )


WINNER_ORDER = ("timestamp", "offset", "partition", "topic")
LATEST_COLUMNS = (*FIELD_NAMES, "topic", "partition", "offset", "timestamp")


def identified_records(messages: DataFrame, run_id: str = DEFAULT_RUN_ID, as_sent: tuple[str, ...] = ()) -> DataFrame:
    """Accepted zone-topic messages with an id key, normalised, beside position and timestamp.

    Fields in ``as_sent`` keep a null where the key is absent, instead of its default.

    Copies of a position are not removed here: they are identical, so any
    later max over them picks the same row.
    """
    acc = D.classify_messages(messages.filter(on_topics(ZONE_TOPICS))).filter(F.col(D.ACCEPTED))
    sent = [P.field_value(F.col(D.PARSED), n, F.col(D.KINDS)).alias(n) for n in as_sent]
    rest = tuple(n for n in FIELD_NAMES if n not in as_sent)
    filled = D.computed(acc, *D.filled_fields(F.col(D.PARSED), run_id, rest), *sent)
    # An absent id was filled with 0; only a key present with a value identifies a person.
    has_id = P.present(F.col(D.PARSED)["id_persona"]) & F.col("id_persona").isNotNull()
    return filled.filter(has_id).select(*POSITION, "timestamp", *FIELD_NAMES)


def latest_per_person(records: DataFrame) -> DataFrame:
    """Keep the winning record per (demo_id, id_persona).

    The winner has the greatest (timestamp, offset, partition, topic).  A
    max over a struct is a partial aggregate, so a person republished
    millions of times costs one row per task before the shuffle.
    """
    rest = [c for c in LATEST_COLUMNS if c not in ("demo_id", "id_persona", *WINNER_ORDER)]
    best = F.max(F.struct(*[F.col(c) for c in WINNER_ORDER], *[F.col(c) for c in rest])).alias("_w")
    agg = records.groupBy("demo_id", "id_persona").agg(best)
    return agg.select(*[F.col(c) if c in ("demo_id", "id_persona") else F.col("_w")[c].alias(c) for c in LATEST_COLUMNS])


def latest_record_per_person(messages: DataFrame, run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    return latest_per_person(identified_records(messages, run_id))
