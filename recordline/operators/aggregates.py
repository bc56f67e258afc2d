"""Grouped counts, means, tallies and top-k over decoded messages.

Every function takes a DataFrame and returns a DataFrame, so the same code
serves a batch table and a streaming query in complete mode.  All of them
are hash aggregates with a map-side partial step: a hot key (a canary run
republishing one person) collapses to one partial row per task before the
shuffle, so no single task receives a third of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordline.functions import stats
from recordline.functions.text import fold_label
from recordline.operators.decode import decode_fields
from recordline.schema import POSITION, ZONE_LABELS, ZONE_TOPICS
from recordline.sources.messages import on_topics


def zone_decoded(messages: DataFrame, fields: tuple[str, ...], keep: tuple[str, ...] = ()) -> DataFrame:
    """Messages of the five zone topics, decoded to the named fields only."""
    return decode_fields(messages.filter(on_topics(ZONE_TOPICS)), fields, keep)


def count_by_zone(decoded: DataFrame) -> DataFrame:
    """Records with an id per (zona, topic_destino), zona ascending, nulls first."""
    return (
        decoded.groupBy("zona", "topic_destino")
        .agg(F.count("id_persona").alias("total_registros"))
        .orderBy(F.asc_nulls_first("zona"), F.asc_nulls_first("topic_destino"))
    )


def income_by_state_unordered(decoded: DataFrame) -> DataFrame:
    agg = decoded.groupBy("estado").agg(
        *stats.mean_parts(F.col("ingreso_mensual"), "inc"),
        F.count("id_persona").alias("total_personas"),
    )
    return agg.select(
        "estado",
        stats.mean_final("inc").alias("promedio_ingreso"),
        "total_personas",
    )


def rank_by_income(df: DataFrame) -> DataFrame:
    """Mean descending (NaN first, nulls last), ties by state ascending with null first."""
    return df.orderBy(F.desc_nulls_last("promedio_ingreso"), F.asc_nulls_first("estado"))


def mean_income_by_state(decoded: DataFrame) -> DataFrame:
    """Mean income and number of records with an id per state, ranked by the mean.

    NULL incomes are skipped, a NaN income makes the mean NaN, and the count
    counts ids, so it is not the mean's denominator.
    """
    return rank_by_income(income_by_state_unordered(decoded))


def top_states_by_income(decoded: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` rows of ``mean_income_by_state``: a top-k report."""
    return mean_income_by_state(decoded).limit(k)


def _zone_counts_row(messages: DataFrame) -> DataFrame:
    """One row with the number of messages on each zone topic (partial + final agg)."""
    return messages.filter(on_topics(ZONE_TOPICS)).agg(
        *[F.count_if(F.col("topic") == t).alias(z) for t, z in zip(ZONE_TOPICS, ZONE_LABELS)]
    )


def topic_tally(messages: DataFrame) -> DataFrame:
    """Messages per zone topic, including topics with none (count 0)."""
    stack = ", ".join(f"'{t}', {z}" for t, z in zip(ZONE_TOPICS, ZONE_LABELS))
    return _zone_counts_row(messages).selectExpr(f"stack({len(ZONE_TOPICS)}, {stack}) AS (topic, messages)")


def topic_tally_wide(messages: DataFrame) -> DataFrame:
    """One row: messages on each zone topic side by side, and their total."""
    row = _zone_counts_row(messages)
    total = sum((F.col(z) for z in ZONE_LABELS[1:]), F.col(ZONE_LABELS[0]))
    return row.select(*ZONE_LABELS, total.alias("total"))


def partition_progress(messages: DataFrame) -> DataFrame:
    """Per (topic, partition): messages received, latest offset, id at that offset.

    The id is decoded where a message is read, so only numbers are aggregated.
    """
    return (
        zone_decoded(messages, ("id_persona",), keep=POSITION)
        .groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("received"),
            F.max("offset").alias("last_offset"),
            F.max_by("id_persona", "offset").alias("last_id"),
        )
    )


def _person(decoded: DataFrame):
    return F.when(F.col("id_persona").isNotNull(), F.struct("demo_id", "id_persona"))


def distinct_people_by_zone(decoded: DataFrame) -> DataFrame:
    """Distinct (demo_id, id_persona) pairs with an id per zone; null demo_id is a value."""
    return decoded.groupBy("zona").agg(F.count_distinct(_person(decoded)).alias("people"))


def approx_distinct_people_by_zone(decoded: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct people per zone (relative std. error ``rsd``)."""
    return decoded.groupBy("zona").agg(
        F.approx_count_distinct(_person(decoded), rsd).cast("double").alias("people_estimate")
    )


def count_by_run_and_zone(decoded: DataFrame) -> DataFrame:
    """Records with an id per (demo_id, zona), keeping runs that share topics apart."""
    return decoded.groupBy("demo_id", "zona").agg(F.count("id_persona").alias("total_registros"))


def mean_income_by_clean_state(decoded: DataFrame) -> DataFrame:
    """Mean finite income per state name folded for case, spacing and Unicode form.

    The groups are first reduced per raw spelling; the folding UDF then runs
    once per distinct spelling, and a second aggregate merges spellings.
    """
    by_raw = decoded.groupBy("estado").agg(
        *stats.mean_parts(F.col("ingreso_mensual"), "inc", skip_nan=True),
        F.count("id_persona").alias("total_personas"),
    )
    merged = by_raw.withColumn("estado_clean", fold_label("estado")).groupBy("estado_clean").agg(
        *stats.merge_parts("inc"), F.sum("total_personas").alias("total_personas")
    )
    return merged.select(
        "estado_clean",
        stats.mean_final("inc").alias("promedio_ingreso"),
        F.col("total_personas").cast("bigint").alias("total_personas"),
    )


def approx_income_quantiles_by_state(decoded: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles of finite incomes per state; rank error at most n / ``accuracy``."""
    x = F.col("ingreso_mensual")
    q = F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy)
    return (
        decoded.filter(x.isNotNull() & ~F.isnan(x))
        .groupBy("estado")
        .agg(q.alias("q"))
        .select("estado", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))
    )


def top_keys_by_topic(messages: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-null keys per topic, ties by key bytes ascending.

    The ``rank <= k`` filter over a window lets the planner insert a partial
    group limit before the shuffle, so each topic's window sees at most k
    rows per upstream partition however many distinct keys it has.
    """
    counts = messages.filter(F.col("key").isNotNull()).groupBy("topic", "key").agg(F.count(F.lit(1)).alias("messages"))
    w = Window.partitionBy("topic").orderBy(F.desc("messages"), F.asc("key"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("topic", "rank", "key", "messages")
    )


def _person_text(decoded: DataFrame):
    """A text key for (demo_id, id_persona) that keeps a null run apart from any text."""
    return F.when(F.col("id_persona").isNotNull(), F.to_json(F.struct("demo_id", "id_persona")))


def people_sketches(decoded: DataFrame, keys: tuple[str, ...] = ("zona",), lg_config_k: int = 14) -> DataFrame:
    """Mergeable HyperLogLog sketches of distinct people per group.

    Sketches of separate slices of a log (days, files, micro-batches) can be
    stored and later merged with ``merge_people_sketches``, so a very large
    log is counted incrementally instead of re-read.
    """
    return decoded.groupBy(*keys).agg(F.hll_sketch_agg(_person_text(decoded), lg_config_k).alias("sketch"))


def merge_people_sketches(sketches: DataFrame, keys: tuple[str, ...] = ("zona",)) -> DataFrame:
    """Estimated distinct people per group from stored sketches."""
    return sketches.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).cast("double").alias("people_estimate")
    )


def partition_skew(messages: DataFrame) -> DataFrame:
    """Per topic: partitions, messages, the largest partition and its share over the mean.

    A ``skew`` far above 1 means one partition carries much more than its
    share, so per-partition work (consumers, windows by partition) is
    unbalanced there.
    """
    per = messages.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("n"))
    return per.groupBy("topic").agg(
        F.count(F.lit(1)).alias("partitions"),
        F.sum("n").alias("messages"),
        F.max("n").alias("largest_partition_messages"),
        (F.max("n") / F.avg("n")).alias("skew"),
    )
