"""Data-quality checks on the message log and on pending records.

Checks are row-local expressions followed, where the input may repeat a
position, by a de-duplication of only the offending rows: the shuffle then
carries the few bad rows, not the whole log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordline.functions import payload as P
from recordline.operators import decode as D
from recordline.operators.ranges import DEFAULT_CHUNK, max_before
from recordline.schema import POSITION, RECORD_FIELDS, ZONE_LABELS, ZONE_TOPICS
from recordline.operators.joins import sized_broadcast
from recordline.sources.messages import on_topics


def _outside(c: Column, lo, hi) -> Column:
    return (c < lo) | (c > hi)


def bad_datetime(c: Column) -> Column:
    """Not a real date-time written exactly ``yyyy-MM-dd HH:mm:ss``.

    The date part must survive a parse and re-format unchanged (so no
    February 30th), the time part must be 00:00:00 to 23:59:59; no time
    zone is involved.
    """
    shape = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z")
    day = F.substring(c, 1, 10)
    real_day = F.date_format(F.try_to_date(day, "yyyy-MM-dd"), "yyyy-MM-dd") == day
    return ~(shape & F.coalesce(real_day, F.lit(False)))


def bad_name(c: Column, max_chars: int | None = None) -> Column:
    """Empty, or with white space at either end (optionally: too long)."""
    cond = (c == "") | c.rlike(r"(?U)^\s|\s$")
    if max_chars is not None:
        cond = cond | (F.char_length(c) > max_chars)
    return cond


def producer_rules(check_zone: bool, name_limit: int | None = None) -> dict[str, Column]:
    """Rule per field: a condition that is true when a non-null value breaks it."""
    rules = {
        "edad": _outside(F.col("edad"), 18, 65),
        "antiguedad_anos": _outside(F.col("antiguedad_anos"), 1, 15),
        "ingreso_mensual": F.isnan("ingreso_mensual") | _outside(F.col("ingreso_mensual"), 8000.0, 65000.0),
        "genero": ~F.col("genero").isin("M", "F"),
        "fecha_registro": bad_datetime(F.col("fecha_registro")),
        "nombre": bad_name(F.col("nombre"), name_limit),
        "apellido": bad_name(F.col("apellido"), name_limit),
        "ciudad": bad_name(F.col("ciudad"), name_limit),
    }
    if check_zone:
        zone_of = F.try_element_at(
            F.create_map(*[x for t, z in zip(ZONE_TOPICS, ZONE_LABELS) for x in (F.lit(t), F.lit(z))]),
            F.col("topic_destino"),
        )
        rules["zona"] = zone_of.isNotNull() & (F.col("zona") != zone_of)
    ordered = [f.name for f in RECORD_FIELDS if f.name in rules]
    return {n: rules[n] for n in ordered}


def rule_breakers(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Rows with a non-null value that breaks its rule, and the names of such ``fields``."""
    names = F.array(
        *[F.when(F.col(n).isNotNull() & F.coalesce(cond, F.lit(False)), F.lit(n)) for n, cond in rules.items()]
    )
    return D.computed(df, F.filter(names, lambda x: x.isNotNull()).alias("fields")).filter(F.size("fields") > 0)


def rule_breaking_messages(messages: DataFrame) -> DataFrame:
    """Accepted zone-topic messages that break the producer's rules: position, raw bytes and the broken ``fields``."""
    checked = ("edad", "antiguedad_anos", "ingreso_mensual", "genero", "zona", "topic_destino", "fecha_registro",
               "nombre", "apellido", "ciudad")
    acc = D.classify_messages(messages.filter(on_topics(ZONE_TOPICS)).select(*POSITION, "value")).filter(
        F.col(D.ACCEPTED)
    )
    dec = D.computed(acc, *[P.field_value(F.col(D.PARSED), n, F.col(D.KINDS)).alias(n) for n in checked])
    dec = dec.select(*POSITION, "value", *checked)
    return rule_breakers(dec, producer_rules(check_zone=True)).select(*POSITION, "value", "fields").distinct()


def rule_breaking_records(records: DataFrame) -> DataFrame:
    """Pending rows that break the producer's rules, whole, with the broken ``fields``."""
    return rule_breakers(records, producer_rules(check_zone=False, name_limit=100)).distinct()


def absent_field_counts(messages: DataFrame) -> DataFrame:
    """Per field: well-formed payloads that omit it, set it null, or give a mistyped value.

    Each payload is reduced where it is read to one small code per field
    (absent, null, mistyped or fine); copies of a position are then dropped
    over the codes, not over the payload bytes, which keeps the shuffle small.
    """
    zone = messages.filter(on_topics(ZONE_TOPICS)).select(*POSITION, "value")
    parsed = D.with_parsed(zone)
    wf = parsed.filter(P.well_formed(F.col("value"), F.col(D.PARSED)))
    codes = []
    for f in RECORD_FIELDS:
        v = F.col(D.PARSED)[f.name]
        k = F.col(D.KINDS)[f.name]
        code = (
            F.when(v.isNull(), F.lit(1))
            .when(P.is_json_null(v, k), F.lit(2))
            .when(~P.fits(v, f, k), F.lit(3))
            .otherwise(F.lit(0))
            .cast("tinyint")
        )
        codes.append(code.alias(f.name))
    per_position = D.computed(wf.select(*POSITION, D.PARSED, D.KINDS, "value"), *codes).select(
        *POSITION, *[f.name for f in RECORD_FIELDS]
    ).distinct()
    aggs = []
    for f in RECORD_FIELDS:
        c = F.col(f.name)
        aggs += [
            F.count_if(c == 1).alias(f"{f.name}__absent"),
            F.count_if(c == 2).alias(f"{f.name}__nulls"),
            F.count_if(c == 3).alias(f"{f.name}__mistyped"),
        ]
    row = per_position.agg(*aggs)
    stack = ", ".join(f"'{f.name}', {f.name}__absent, {f.name}__nulls, {f.name}__mistyped" for f in RECORD_FIELDS)
    return row.selectExpr(f"stack({len(RECORD_FIELDS)}, {stack}) AS (field, absent, nulls, mistyped)")


def misrouted_messages(messages: DataFrame) -> DataFrame:
    """Positions whose payload names a target topic other than the one it arrived on."""
    dec = D.decode_fields(messages, ("topic_destino",), keep=POSITION)
    return dec.filter(F.col("topic_destino").isNotNull() & (F.col("topic_destino") != F.col("topic"))).distinct()


def key_payload_mismatch(messages: DataFrame) -> DataFrame:
    """Accepted zone-topic messages whose key is not the UTF-8 text of their payload's id."""
    acc = D.classify_messages(messages.filter(on_topics(ZONE_TOPICS)).select(*POSITION, "key", "value")).filter(
        F.col(D.ACCEPTED)
    )
    dec = D.computed(acc, P.field_value(F.col(D.PARSED), "id_persona", F.col(D.KINDS)).alias("id_persona")).select(
        *POSITION, "key", "id_persona"
    )
    id_bytes = F.col("id_persona").cast("string").cast("binary")
    mismatch = (F.col("key").isNull() != F.col("id_persona").isNull()) | (
        F.col("key").isNotNull() & F.col("id_persona").isNotNull() & (F.col("key") != id_bytes)
    )
    return dec.filter(mismatch).distinct()


def catalog_conformance(messages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Positions on topics missing from the catalog, or outside the topic's partition count."""
    cat = sized_broadcast(catalog.select("topic", F.col("partitions").alias("_parts")))
    j = messages.select(*POSITION).join(cat, on="topic", how="left")
    reason = F.when(F.col("_parts").isNull(), F.lit("unknown_topic")).when(
        (F.col("partition") < 0) | (F.col("partition") >= F.col("_parts")), F.lit("bad_partition")
    )
    return j.select(*POSITION, reason.alias("reason")).filter(F.col("reason").isNotNull()).distinct()


def run_keys(messages: DataFrame, run_id: str) -> DataFrame:
    """(position, demo_id, id_persona) of accepted zone-topic messages, absent keys filled in.

    Payloads are checked and decoded where they are read; copies of a
    position are dropped over these three small columns, not over payloads.
    """
    acc = D.classify_messages(messages.filter(on_topics(ZONE_TOPICS)).select(*POSITION, "value"))
    acc = acc.filter(F.col(D.ACCEPTED))
    keys = D.filled_fields(F.col(D.PARSED), run_id, ("demo_id", "id_persona"))
    return D.computed(acc, *keys).select(*POSITION, "demo_id", "id_persona").distinct()


def run_completeness(filled: DataFrame) -> DataFrame:
    """Per run label: records arrived, distinct ids and the id range they cover."""
    return filled.groupBy("demo_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("id_persona").alias("distinct_ids"),
        F.min("id_persona").alias("min_id"),
        F.max("id_persona").alias("max_id"),
    )


def out_of_order_messages(messages: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Late messages: stamped earlier than some message at a lower offset of their partition."""
    pos = D.distinct_positions(messages.select(*POSITION, "timestamp"))
    scanned = max_before(pos, ("topic", "partition"), "offset", "timestamp", "max_earlier_timestamp", chunk)
    late = scanned.filter(F.col("max_earlier_timestamp") > F.col("timestamp"))
    return late.select(
        *POSITION,
        "timestamp",
        "max_earlier_timestamp",
        (F.unix_micros("max_earlier_timestamp") - F.unix_micros("timestamp")).alias("delay_us"),
    )



def rejection_reasons(messages: DataFrame) -> DataFrame:
    """Why each refused zone-topic payload was refused.

    One row per distinct refused position: ``reason`` is the first failing
    check in the order null value, invalid UTF-8, not one JSON object, text
    after the object, mistyped field; ``fields`` lists every mistyped field.
    """
    zone = messages.filter(on_topics(ZONE_TOPICS)).select(*POSITION, "value")
    c = D.classify_messages(zone).filter(~F.col(D.ACCEPTED))
    parsed = F.col(D.PARSED)
    value = F.col("value")
    mistyped = F.filter(
        F.array(*[F.when(~P.fits(parsed[f.name], f, F.col(D.KINDS)[f.name]), F.lit(f.name)) for f in RECORD_FIELDS]),
        lambda x: x.isNotNull(),
    )
    reason = (
        F.when(value.isNull(), F.lit("null_value"))
        .when(~F.coalesce(F.is_valid_utf8(P.payload_text(value)), F.lit(False)), F.lit("invalid_utf8"))
        .when(~P.is_object(parsed), F.lit("not_a_json_object"))
        .when(~P.nothing_after_object(value), F.lit("text_after_object"))
        .otherwise(F.lit("mistyped_field"))
    )
    # copies of a position get the same reason; only refused rows are de-duplicated
    return D.computed(c, reason.alias("reason"), mistyped.alias("fields")).select(*POSITION, "reason", "fields").distinct()


def lateness_by_topic(late: DataFrame, positions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per topic: messages, late messages, and the median, 95th and 100th percentile delay.

    ``late`` is the output of ``out_of_order_messages``.  The delays say how
    long a watermark must wait so that an event-time window over the topic
    drops no message.
    """
    totals = positions.groupBy("topic").agg(F.count(F.lit(1)).alias("messages"))
    stats = late.groupBy("topic").agg(
        F.count(F.lit(1)).alias("late_messages"),
        F.percentile_approx("delay_us", [0.5, 0.95], accuracy).alias("_q"),
        F.max("delay_us").alias("max_delay_us"),
    )
    return totals.join(stats, on="topic", how="left").select(
        "topic",
        "messages",
        F.coalesce("late_messages", F.lit(0)).alias("late_messages"),
        F.col("_q")[0].alias("p50_delay_us"),
        F.col("_q")[1].alias("p95_delay_us"),
        "max_delay_us",
    )


def person_zone_conflicts(messages: DataFrame) -> DataFrame:
    """People of a run whose accepted records name more than one zone, in whatever case.

    Routing depends on the id only, so one person belongs to one zone; a
    person seen in several zones was misrouted or an id was reused within a
    run.  One row per (demo_id, id_persona): the zones seen (sorted) and the
    distinct positions that carry the person.  The set of zones is bounded by
    the number of zone labels, so a person published millions of times still
    aggregates in a partial step.
    """
    acc = D.classify_messages(messages.filter(on_topics(ZONE_TOPICS)).select(*POSITION, "value"))
    acc = acc.filter(F.col(D.ACCEPTED))
    keys = ("demo_id", "id_persona", "zona")
    dec = (
        D.computed(acc, *[P.field_value(F.col(D.PARSED), n, F.col(D.KINDS)).alias(n) for n in keys])
        .filter(F.col("id_persona").isNotNull() & F.col("zona").isNotNull())
        .select(*POSITION, "demo_id", "id_persona", F.lower(F.trim("zona")).alias("zona"))
        .distinct()
    )
    per = dec.groupBy("demo_id", "id_persona").agg(
        F.array_sort(F.collect_set("zona")).alias("zones"), F.count(F.lit(1)).alias("messages")
    )
    return per.filter(F.size("zones") > 1)
