"""Topic routing and zone lookup as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordline.schema import UNKNOWN_ZONE, ZONE_LABELS, ZONE_TOPICS


def round_robin(id_col: Column, choices: tuple[str, ...]) -> Column:
    """Choice number ((id - 1) mod n), counted from 0, for any integer id."""
    n = len(choices)
    idx = F.pmod(id_col - F.lit(1), F.lit(n)) + F.lit(1)
    return F.element_at(F.array(*[F.lit(c) for c in choices]), idx.cast("int"))


def route_topic(id_col: Column) -> Column:
    return round_robin(id_col, ZONE_TOPICS)


def route_zone(id_col: Column) -> Column:
    return round_robin(id_col, ZONE_LABELS)


def zone_of_topic(topic: Column, fallback: str = UNKNOWN_ZONE) -> Column:
    """Exact, case-sensitive lookup of the five zone topics; anything else is ``fallback``."""
    lookup = F.create_map(*[x for t, z in zip(ZONE_TOPICS, ZONE_LABELS) for x in (F.lit(t), F.lit(z))])
    return F.coalesce(F.try_element_at(lookup, topic), F.lit(fallback))
