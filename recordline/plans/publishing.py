"""Producer-side jobs: validate, route, encode and publish pending records."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordline.operators import publish as Pub
from recordline.operators import quality as Q
from recordline.session import work_path
from recordline.sinks.topics import write_to_topic_folders
from recordline.sources.messages import message_log
from recordline.sources.tables import read_table

log = logging.getLogger(__name__)


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "person_records")


def encode_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct pending record as a keyed JSON message."""
    return Pub.encode_messages(_records(spark, base_dir))


def route_round_robin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Target topic and zone of each distinct pending record."""
    return Pub.route_round_robin(_records(spark, base_dir))


def zone_from_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zone label of every topic name seen in the catalogue or the log."""
    names = read_table(spark, base_dir, "topic_catalog").select("topic").unionByName(
        message_log(spark, base_dir, decoding=False).select("topic")
    )
    return Pub.zone_from_topic(names)


def publish_person_records(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Publish every distinct pending record to its zone topic folder; return what was written.

    The rows keep ``demo_id`` and ``id_persona`` beside the message as
    lineage.  The per-topic tally is observed during the write and logged.
    """
    out_path = out_path or work_path(spark, "published", unique=True)
    msgs = Pub.publish_messages(_records(spark, base_dir))
    tally = write_to_topic_folders(msgs, out_path, extra=("demo_id", "id_persona"))
    log.info("published per topic: %s", tally)
    _write_tally(spark, tally, f"{out_path}_tally")
    schema = "demo_id string, id_persona bigint, topic string, key binary, value binary"
    return spark.read.schema(schema).parquet(out_path).select("demo_id", "id_persona", "topic", "key", "value")


def _write_tally(spark: SparkSession, tally: dict[str, int], path: str) -> None:
    """Keep the per-topic tally of a publish as a one-row table."""
    spark.createDataFrame([{k: int(v) for k, v in tally.items()}]).write.mode("overwrite").parquet(path)


def validate_person_records(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Quarantine pending rows that break the producer's rules, publish only the others.

    The quarantine holds whole rows; returns each (demo_id, id_persona, field) broken.
    """
    out_path = out_path or work_path(spark, "validated_publish", unique=True)
    publish_valid_person_records(spark, base_dir, f"{out_path}/messages", f"{out_path}/quarantine")
    broken = spark.read.parquet(f"{out_path}/quarantine")
    return broken.select("demo_id", "id_persona", F.explode("fields").alias("field"))


def publish_valid_person_records(spark: SparkSession, base_dir: str, out_path: str, quarantine_path: str) -> dict[str, int]:
    """Quarantine rows that break the producer's rules and publish only the others."""
    records = _records(spark, base_dir)
    Q.rule_breaking_records(records).write.mode("overwrite").parquet(quarantine_path)
    flagged = spark.read.parquet(quarantine_path).select("demo_id", "id_persona").distinct()
    clean = records.join(flagged, on=["demo_id", "id_persona"], how="left_anti")
    tally = write_to_topic_folders(Pub.publish_messages(clean), out_path)
    _write_tally(spark, tally, f"{out_path}_tally")
    return tally


# The result of each job stated independently in SQL (DuckDB dialect, tables
# registered as views under their names); tests compare the jobs with these.

ROUTE_ROUND_ROBIN_SQL = """
SELECT DISTINCT demo_id, id_persona,
       'datos-usuarios-zona' || CAST(((id_persona - 1) % 5 + 5) % 5 + 1 AS VARCHAR) AS topic_destino,
       'zona' || CAST(((id_persona - 1) % 5 + 5) % 5 + 1 AS VARCHAR) AS zona
FROM person_records
"""

ZONE_FROM_TOPIC_SQL = """
SELECT topic,
       CASE topic WHEN 'datos-usuarios-zona1' THEN 'zona1' WHEN 'datos-usuarios-zona2' THEN 'zona2'
                  WHEN 'datos-usuarios-zona3' THEN 'zona3' WHEN 'datos-usuarios-zona4' THEN 'zona4'
                  WHEN 'datos-usuarios-zona5' THEN 'zona5' ELSE 'zona-desconocida' END AS zona
FROM (SELECT topic FROM topic_catalog UNION SELECT topic FROM topic_messages)
"""

VALIDATE_PERSON_RECORDS_SQL = """
WITH d AS (SELECT DISTINCT * FROM person_records),
v AS (
  SELECT demo_id, id_persona, 'edad' AS field FROM d WHERE edad NOT BETWEEN 18 AND 65
  UNION ALL SELECT demo_id, id_persona, 'antiguedad_anos' FROM d WHERE antiguedad_anos NOT BETWEEN 1 AND 15
  UNION ALL SELECT demo_id, id_persona, 'ingreso_mensual' FROM d
    WHERE isnan(ingreso_mensual) OR ingreso_mensual NOT BETWEEN 8000 AND 65000
  UNION ALL SELECT demo_id, id_persona, 'genero' FROM d WHERE genero NOT IN ('M', 'F')
  UNION ALL SELECT demo_id, id_persona, 'fecha_registro' FROM d
    WHERE fecha_registro IS NOT NULL AND (NOT regexp_full_match(fecha_registro, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       OR try_strptime(fecha_registro, '%Y-%m-%d %H:%M:%S') IS NULL)
  UNION ALL SELECT demo_id, id_persona, 'nombre' FROM d
    WHERE nombre = '' OR regexp_matches(nombre, '^\\s|\\s$') OR length(nombre) > 100
  UNION ALL SELECT demo_id, id_persona, 'apellido' FROM d
    WHERE apellido = '' OR regexp_matches(apellido, '^\\s|\\s$') OR length(apellido) > 100
  UNION ALL SELECT demo_id, id_persona, 'ciudad' FROM d
    WHERE ciudad = '' OR regexp_matches(ciudad, '^\\s|\\s$') OR length(ciudad) > 100
)
SELECT DISTINCT * FROM v
"""
