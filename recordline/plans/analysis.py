"""Batch analysis jobs over a folder of tables.

Each job takes a session and the folder holding the Parquet tables and
returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordline.operators import aggregates as A
from recordline.operators import cube
from recordline.operators import decode as D
from recordline.operators import positions as Pos
from recordline.schema import DEFAULT_RUN_ID
from recordline.sources.messages import message_log

ZONE_KEYS = ("zona", "topic_destino", "id_persona")
INCOME_KEYS = ("estado", "ingreso_mensual", "id_persona")
PEOPLE_KEYS = ("zona", "demo_id", "id_persona")


def decode_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every message, permissively decoded beside its position."""
    return D.decode_messages(message_log(spark, base_dir))


def count_by_zone(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records with an id per (zona, topic_destino) over the zone topics, zona ascending with nulls first."""
    return A.count_by_zone(A.zone_decoded(message_log(spark, base_dir), ZONE_KEYS))


def mean_income_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean income and records with an id per state, ranked by the mean."""
    return A.mean_income_by_state(A.zone_decoded(message_log(spark, base_dir), INCOME_KEYS))


def top_states_by_income(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten states with the highest mean income."""
    return A.top_states_by_income(A.zone_decoded(message_log(spark, base_dir), INCOME_KEYS))


def topic_tally(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages per zone topic, zero where a topic has none."""
    return A.topic_tally(message_log(spark, base_dir, decoding=False))


def topic_tally_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages per zone topic side by side in one row, with their total."""
    return A.topic_tally_wide(message_log(spark, base_dir, decoding=False))


def partition_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per zone-topic partition: messages received, latest offset and the id at it."""
    return A.partition_progress(message_log(spark, base_dir))


def distinct_people_by_zone(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (demo_id, id_persona) pairs with an id per zone."""
    return A.distinct_people_by_zone(A.zone_decoded(message_log(spark, base_dir), PEOPLE_KEYS))


def approx_distinct_people_by_zone(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct people per zone (HyperLogLog, 1% standard error)."""
    return A.approx_distinct_people_by_zone(A.zone_decoded(message_log(spark, base_dir), PEOPLE_KEYS))


def count_by_run_and_zone(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records with an id per (demo_id, zona)."""
    return A.count_by_run_and_zone(A.zone_decoded(message_log(spark, base_dir), PEOPLE_KEYS))


def mean_income_by_clean_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean finite income per folded state name."""
    return A.mean_income_by_clean_state(A.zone_decoded(message_log(spark, base_dir), INCOME_KEYS))


def income_cube(spark: SparkSession, base_dir: str, run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """People, mean and median income for every combination of state, occupation and education, with all subtotals."""
    as_sent = (*cube.DIMENSIONS, "ingreso_mensual")
    records = Pos.identified_records(message_log(spark, base_dir), run_id, as_sent)
    return cube.income_cube(Pos.latest_per_person(records))


def approx_income_quantiles_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Income quartiles per state within a 1% rank error."""
    return A.approx_income_quantiles_by_state(A.zone_decoded(message_log(spark, base_dir), ("estado", "ingreso_mensual")))


def top_keys_by_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most frequent keys of each topic."""
    return A.top_keys_by_topic(message_log(spark, base_dir, decoding=False))


def partition_skew(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic: partitions, messages, largest partition and its share over the mean."""
    return A.partition_skew(message_log(spark, base_dir, decoding=False))


def reject_malformed_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct zone-topic positions whose payload is refused, with the raw bytes."""
    return D.reject_malformed_messages(message_log(spark, base_dir))


def fill_absent_fields(spark: SparkSession, base_dir: str, run_id: str = D.DEFAULT_RUN_ID) -> DataFrame:
    """Accepted payloads normalised to 16 fields, absent keys given their defaults."""
    return D.fill_absent_fields(message_log(spark, base_dir), run_id)


def conform_sql_types(spark: SparkSession, base_dir: str, run_id: str = D.DEFAULT_RUN_ID) -> DataFrame:
    """SQL-typed income and a flag for records within the table's column limits."""
    return D.conform_sql_types(D.fill_absent_fields(message_log(spark, base_dir), run_id))


# The result of each job stated independently in SQL (DuckDB dialect, tables
# registered as views under their names); tests compare the jobs with these.

TOPIC_TALLY_SQL = """
SELECT t.topic, count(m.topic) AS messages
FROM (VALUES ('datos-usuarios-zona1'), ('datos-usuarios-zona2'), ('datos-usuarios-zona3'),
             ('datos-usuarios-zona4'), ('datos-usuarios-zona5')) t(topic)
LEFT JOIN topic_messages m ON m.topic = t.topic
GROUP BY t.topic
"""

TOPIC_TALLY_WIDE_SQL = """
SELECT count_if(topic = 'datos-usuarios-zona1') AS zona1, count_if(topic = 'datos-usuarios-zona2') AS zona2,
       count_if(topic = 'datos-usuarios-zona3') AS zona3, count_if(topic = 'datos-usuarios-zona4') AS zona4,
       count_if(topic = 'datos-usuarios-zona5') AS zona5,
       count_if(topic IN ('datos-usuarios-zona1', 'datos-usuarios-zona2', 'datos-usuarios-zona3',
                          'datos-usuarios-zona4', 'datos-usuarios-zona5')) AS total
FROM topic_messages
"""

TOP_KEYS_BY_TOPIC_SQL = """
WITH c AS (
  SELECT topic, "key", count(*) AS messages FROM topic_messages WHERE "key" IS NOT NULL GROUP BY topic, "key"
), r AS (
  SELECT *, row_number() OVER (PARTITION BY topic ORDER BY messages DESC, "key") AS "rank" FROM c
)
SELECT topic, "rank", "key", messages FROM r WHERE "rank" <= 10
"""

PARTITION_SKEW_SQL = """
WITH p AS (SELECT topic, "partition", count(*) AS n FROM topic_messages GROUP BY ALL)
SELECT topic, count(*) AS partitions, sum(n) AS messages, max(n) AS largest_partition_messages,
       max(n) / avg(n) AS skew
FROM p GROUP BY topic
"""

SUBSCRIBE_ZONE_TOPICS_SQL = """
SELECT * FROM topic_messages
WHERE topic IN ('datos-usuarios-zona1', 'datos-usuarios-zona2', 'datos-usuarios-zona3',
                'datos-usuarios-zona4', 'datos-usuarios-zona5')
"""
