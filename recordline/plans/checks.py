"""Quality and position jobs over the message log and its catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordline.operators import decode as D
from recordline.operators import history as H
from recordline.operators import positions as Pos
from recordline.operators import quality as Q
from recordline.schema import MESSAGE_COLUMNS, MESSAGE_SCHEMA
from recordline.session import work_path
from recordline.streaming import upsert as U
from recordline.sources.messages import message_log
from recordline.sources.tables import read_table


def field_rule_violations(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Quarantine messages that break the producer's rules, and return each broken (position, field)."""
    quarantine = out_path or work_path(spark, "rule_quarantine", unique=True)
    Q.rule_breaking_messages(message_log(spark, base_dir)).write.parquet(quarantine)
    return spark.read.parquet(quarantine).select(*D.POSITION, F.explode("fields").alias("field"))


def absent_field_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per field: well-formed payloads that omit it, null it or mistype it."""
    return Q.absent_field_counts(message_log(spark, base_dir))


def misrouted_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positions whose payload names another target topic than the one it is on."""
    return Q.misrouted_messages(message_log(spark, base_dir))


def key_payload_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted messages whose key is not the text of their payload's id."""
    return Q.key_payload_mismatch(message_log(spark, base_dir))


def catalog_conformance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positions on uncatalogued topics or outside their topic's partitions."""
    return Q.catalog_conformance(message_log(spark, base_dir, decoding=False), read_table(spark, base_dir, "topic_catalog"))


def run_completeness(spark: SparkSession, base_dir: str, run_id: str = D.DEFAULT_RUN_ID) -> DataFrame:
    """Per run: records, distinct ids and the id range covered."""
    return Q.run_completeness(Q.run_keys(message_log(spark, base_dir), run_id))


def person_zone_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """People of a run whose accepted records name more than one zone."""
    return Q.person_zone_conflicts(message_log(spark, base_dir))


def rejection_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Why each refused zone-topic payload was refused."""
    return Q.rejection_reasons(message_log(spark, base_dir))


def _timed_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The distinct (position, timestamp) list, written once and scanned by the lateness jobs."""
    path = work_path(spark, "timed_positions", unique=True)
    D.distinct_positions(message_log(spark, base_dir, decoding=False).select(*D.POSITION, "timestamp")).write.parquet(path)
    return spark.read.parquet(path)


def out_of_order_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages stamped earlier than a message at a lower offset of their partition."""
    return Q.out_of_order_messages(_timed_positions(spark, base_dir))


def lateness_by_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic: late messages and their delay percentiles."""
    pos = _timed_positions(spark, base_dir)
    return Q.lateness_by_topic(Q.out_of_order_messages(pos), pos)


def dedupe_replayed_positions(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the log with one row per position as a table, and return that table."""
    out_path = out_path or work_path(spark, "deduplicated_log", unique=True)
    Pos.write_log_table(Pos.dedupe_replayed_positions(message_log(spark, base_dir, decoding=False)), out_path)
    return spark.read.schema(MESSAGE_SCHEMA).parquet(out_path).select(*MESSAGE_COLUMNS)


def producer_retry_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Identical (key, value) sent at several offsets of one partition."""
    return Pos.producer_retry_duplicates(message_log(spark, base_dir, decoding=False))


def latest_record_per_person(
    spark: SparkSession, base_dir: str, run_id: str = D.DEFAULT_RUN_ID, table: str | None = None
) -> DataFrame:
    """Build the person table keyed by (demo_id, id_persona) from the whole log and return it.

    It stands before all batches of the streaming upsert, which can keep the
    table current afterwards.
    """
    table = table or work_path(spark, "person_table", unique=True)
    U.build_person_table(spark, message_log(spark, base_dir, decoding=False), table, run_id)
    return U.person_table(spark, table)


def person_history(
    spark: SparkSession, base_dir: str, run_id: str = D.DEFAULT_RUN_ID, out_path: str | None = None
) -> DataFrame:
    """Write every version of each person's record with its time span as a table, and return it."""
    out_path = out_path or work_path(spark, "person_history", unique=True)
    H.person_versions(Pos.identified_records(message_log(spark, base_dir), run_id)).write.parquet(out_path)
    return spark.read.parquet(out_path)


# The result of each job stated independently in SQL (DuckDB dialect, tables
# registered as views under their names); tests compare the jobs with these.

DEDUPLICATED_LOG_SQL = "SELECT DISTINCT * FROM topic_messages"

PRODUCER_RETRY_DUPLICATES_SQL = """
WITH pos AS (
  SELECT DISTINCT topic, "partition", "offset", "key", "value" FROM topic_messages
  WHERE "key" IS NOT NULL AND "value" IS NOT NULL
)
SELECT topic, "partition", "key", min("offset") AS first_offset, count(*) AS copies
FROM pos GROUP BY topic, "partition", "key", "value" HAVING count(*) > 1
"""

CATALOG_CONFORMANCE_SQL = """
SELECT DISTINCT m.topic, m."partition", m."offset",
       CASE WHEN c.topic IS NULL THEN 'unknown_topic' ELSE 'bad_partition' END AS reason
FROM topic_messages m LEFT JOIN topic_catalog c ON m.topic = c.topic
WHERE c.topic IS NULL OR m."partition" < 0 OR m."partition" >= c.partitions
"""

OUT_OF_ORDER_MESSAGES_SQL = """
WITH pos AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_messages),
s AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_earlier_timestamp
  FROM pos
)
SELECT *, epoch_us(max_earlier_timestamp) - epoch_us("timestamp") AS delay_us
FROM s WHERE max_earlier_timestamp > "timestamp"
"""
