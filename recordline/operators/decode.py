"""Decode, validate and normalise message payloads.

``decode_messages`` is the permissive reader the live analysis uses: every
message stays, bad payloads give NULL fields.  ``classify_messages`` adds the
strict acceptance an archiver applies; ``reject_malformed_messages`` and
``fill_absent_fields`` split messages on it.  All of it is column
expressions on one ``from_json`` parse, so it runs inside whole-stage code
generation, on batch and streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordline.functions import payload as P
from recordline.schema import (
    DEFAULT_RUN_ID,
    FIELD_NAMES,
    POSITION,
    RECORD_FIELDS,
    RUN_DEFAULT,
    TOPIC_DEFAULT,
    ZONE_TOPICS,
)
from recordline.sources.messages import on_topics

PARSED = "_payload"
KINDS = "_kinds"
ACCEPTED = "_accepted"


def computed(df: DataFrame, *cols: Column) -> DataFrame:
    """Add named columns that are computed once per row.

    The columns are evaluated in one projection, where common
    subexpressions are shared, and then re-emitted by a one-row generator.
    The optimizer pushes a filter below a projection by copying the
    projected expressions into the condition; it does not push it below a
    generator's output, so a costly decode is never evaluated again inside
    a later filter.
    """
    base = list(df.columns)
    staged = df.select("*", *cols)
    names = staged.columns[len(base):]
    return staged.select(*base, F.inline(F.array(F.struct(*[F.col(n) for n in names]))))


def with_parsed(messages: DataFrame, fields: tuple[str, ...] | None = None) -> DataFrame:
    """Add the parsed payload ``_payload`` and the JSON types of its keys ``_kinds``, once per row.

    The struct comes out of a one-element generator, so the optimizer cannot
    substitute the parse into every later filter condition that reads it
    (predicates are not pushed below a generator's output).
    """
    parsed = computed(messages, P.parse_payload(F.col("value"), fields).alias(PARSED))
    return computed(parsed, P.kinds_of(F.col(PARSED), fields).alias(KINDS))


def decoded_fields(parsed: Column) -> list[Column]:
    """The 16 typed record fields; all NULL unless the payload is an object."""
    ok = P.is_object(parsed)
    return [F.when(ok, P.field_value(parsed, n, F.col(KINDS))).alias(n) for n in FIELD_NAMES]


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = POSITION) -> DataFrame:
    """Permissive decode: ``keep`` columns, then the 16 typed fields, one row per message."""
    return computed(with_parsed(messages.select(*keep, "value")), *decoded_fields(F.col(PARSED))).select(
        *keep, *FIELD_NAMES
    )


def decode_fields(messages: DataFrame, fields: tuple[str, ...], keep: tuple[str, ...] = ()) -> DataFrame:
    """Permissive decode of only the named fields, for aggregates that need a few."""
    parsed = F.col(PARSED)
    ok = P.is_object(parsed)
    typed = [F.when(ok, P.field_value(parsed, n, F.col(KINDS))).alias(n) for n in fields]
    return computed(with_parsed(messages.select(*keep, "value"), fields), *typed).select(*keep, *fields)


def acceptance(parsed: Column) -> Column:
    """Strict acceptance: well-formed UTF-8 JSON object whose known keys fit their types."""
    return P.well_formed(F.col("value"), parsed) & P.all_fields_fit(parsed, F.col(KINDS))


def classify_messages(messages: DataFrame) -> DataFrame:
    """Add ``_payload`` and the boolean ``_accepted``.

    The decision is also produced by a one-element generator, so a later
    filter on it reads the computed flag instead of re-evaluating every
    field check inside the filter.
    """
    return computed(with_parsed(messages), acceptance(F.col(PARSED)).alias(ACCEPTED))


def distinct_positions(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Rows sharing a position are identical copies, so a distinct over the
    selected columns is the same as a distinct over the position; it plans
    as a hash aggregate (map-side partial, then final), even with byte
    columns, where a keep-first de-duplication would need a sort.
    """
    return messages.distinct()


def reject_malformed_messages(messages: DataFrame, topics: tuple[str, ...] = ZONE_TOPICS) -> DataFrame:
    """Quarantine: every distinct position whose payload is refused, with its raw bytes.

    Copies of a position get the same decision, so payloads are checked where
    they are read and only the refused ones are shuffled to drop copies.
    """
    zone = messages.filter(on_topics(topics)).select(*POSITION, "value")
    refused = classify_messages(zone).filter(~F.col(ACCEPTED)).select(*POSITION, "value")
    return distinct_positions(refused)


def accepted_messages(messages: DataFrame, topics: tuple[str, ...] = ZONE_TOPICS) -> DataFrame:
    """Distinct accepted positions of the topics, with ``_payload`` kept for later steps."""
    zone = distinct_positions(messages.filter(on_topics(topics)))
    return classify_messages(zone).filter(F.col(ACCEPTED)).drop(ACCEPTED)


def _default(field, run_id: str | Column) -> Column:
    if field.default == RUN_DEFAULT:
        return run_id if isinstance(run_id, Column) else F.lit(run_id)
    if field.default == TOPIC_DEFAULT:
        return F.col("topic")
    return F.lit(field.default).cast(field.spark_type)


def filled_fields(parsed: Column, run_id: str | Column, names: tuple[str, ...] | None = None) -> list[Column]:
    """Typed value of each present key, else its default; explicit null stays null.

    ``names`` limits the output to those fields (all 16 by default).
    """
    out = []
    for f in RECORD_FIELDS:
        if names is not None and f.name not in names:
            continue
        v = parsed[f.name]
        kind = F.col(KINDS)[f.name]
        out.append(F.when(P.present(v), P.typed_value(v, f, kind)).otherwise(_default(f, run_id)).alias(f.name))
    return out


def fill_absent_fields(
    messages: DataFrame,
    run_id: str = DEFAULT_RUN_ID,
    keep: tuple[str, ...] = POSITION,
    topics: tuple[str, ...] = ZONE_TOPICS,
) -> DataFrame:
    """Accepted messages normalised to all 16 fields (one row per distinct position)."""
    needed = dict.fromkeys((*POSITION, *keep, "value"))  # nothing else is shuffled to drop copies
    acc = accepted_messages(messages.select(*needed), topics)
    return computed(acc, *filled_fields(F.col(PARSED), run_id)).select(*keep, *FIELD_NAMES)


def fill_batch(classified: DataFrame, run_id: str, keep: tuple[str, ...] = POSITION) -> DataFrame:
    """``filled_fields`` over already classified and accepted rows."""
    return computed(classified, *filled_fields(F.col(PARSED), run_id)).select(*keep, *FIELD_NAMES)


TEXT_LIMITS = {f.name: f.max_chars for f in RECORD_FIELDS if f.kind == "text"}


def income_sql(income: Column) -> Column:
    """Income as DECIMAL(10,2), half away from zero; NULL for NaN, infinities, overflow."""
    return income.try_cast("decimal(10,2)")


def conform_sql_types(filled: DataFrame) -> DataFrame:
    """SQL-typed income and a flag for records that fit the table's column limits."""
    ingreso_sql = income_sql(F.col("ingreso_mensual"))
    fit = ingreso_sql.isNotNull() | F.col("ingreso_mensual").isNull()
    for name, limit in TEXT_LIMITS.items():
        fit = fit & (F.col(name).isNull() | (F.char_length(name) <= limit))
    return filled.select(*POSITION, ingreso_sql.alias("ingreso_sql"), fit.alias("fits_sql"))
