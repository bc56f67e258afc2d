"""Routing, encoding and publishing of pending person records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordline.functions.payload import record_json
from recordline.functions.routing import route_topic, route_zone, zone_of_topic
from recordline.schema import FIELD_NAMES

PERSON_KEY = ("demo_id", "id_persona")


def distinct_people(records: DataFrame) -> DataFrame:
    """One row per (demo_id, id_persona); repeated rows of a person are whole copies."""
    return records.distinct()


def encode_key(id_col: Column) -> Column:
    """The id as UTF-8 decimal text."""
    return id_col.cast("string").cast("binary")


def encode_value(cols: list[str]) -> Column:
    """The named columns as one UTF-8 JSON object; nulls written as null, never omitted."""
    doubles = [c for c in cols if c == "ingreso_mensual"]
    return record_json(cols, doubles).cast("binary")


def encode_messages(records: DataFrame) -> DataFrame:
    """Key and JSON value per distinct pending record (its own columns only)."""
    cols = [c for c in records.columns]
    return distinct_people(records).select(
        *PERSON_KEY, encode_key(F.col("id_persona")).alias("key"), encode_value(cols).alias("value")
    )


def route_round_robin(records: DataFrame) -> DataFrame:
    """Target topic and zone per distinct record by round-robin on its id."""
    return distinct_people(records).select(
        *PERSON_KEY,
        route_topic(F.col("id_persona")).alias("topic_destino"),
        route_zone(F.col("id_persona")).alias("zona"),
    )


def zone_from_topic(topic_names: DataFrame) -> DataFrame:
    """Distinct topic names with their zone label, or the fallback label."""
    return topic_names.select("topic").distinct().select("topic", zone_of_topic(F.col("topic")).alias("zona"))


def publish_messages(records: DataFrame) -> DataFrame:
    """Messages to publish: route each distinct record, then encode all 16 record keys."""
    routed = distinct_people(records).select(
        *[c for c in records.columns],
        route_topic(F.col("id_persona")).alias("topic_destino"),
        route_zone(F.col("id_persona")).alias("zona"),
    )
    present = set(routed.columns)
    value_cols = [c for c in FIELD_NAMES if c in present]
    return routed.select(
        *PERSON_KEY,
        F.col("topic_destino").alias("topic"),
        encode_key(F.col("id_persona")).alias("key"),
        encode_value(value_cols).alias("value"),
    )


