"""Keep a person table current by merging each micro-batch into it.

The table is keyed by (demo_id, id_persona).  A batch adds its own winner per
person; the current record is the winner over all batches, by (timestamp,
offset, partition, topic).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from recordline.operators.positions import LATEST_COLUMNS, identified_records, latest_per_person
from recordline.schema import DEFAULT_RUN_ID, MESSAGE_SCHEMA, RECORD_SCHEMA
from recordline.sources.messages import spread
from recordline.streaming.merged import COMPACT_EVERY, MergedTable

TABLE_SCHEMA = StructType([{f.name: f for f in (*RECORD_SCHEMA, *MESSAGE_SCHEMA)}[name] for name in LATEST_COLUMNS])


def _people(spark: SparkSession, table: str, compact_every: int = COMPACT_EVERY) -> MergedTable:
    return MergedTable(spark, table, TABLE_SCHEMA, latest_per_person, compact_every)


def _winners(messages: DataFrame, run_id: str) -> DataFrame:
    return latest_per_person(identified_records(spread(messages), run_id))


def build_person_table(spark: SparkSession, messages: DataFrame, table: str, run_id: str = DEFAULT_RUN_ID) -> None:
    """Start the table from a whole log (a plain scan); a stream can then keep it current."""
    _people(spark, table).replace(_winners(messages, run_id))


def merge_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    table: str,
    run_id: str = DEFAULT_RUN_ID,
    compact_every: int = COMPACT_EVERY,
) -> None:
    """Merge one batch of messages (a plain scan or micro-batch) into the person table."""
    _people(spark, table, compact_every).add(_winners(batch, run_id), batch_id)


def upsert_person_table(
    spark: SparkSession,
    messages: DataFrame,
    table: str,
    checkpoint: str,
    run_id: str = DEFAULT_RUN_ID,
    compact_every: int = COMPACT_EVERY,
    trigger: dict | None = None,
):
    """Start the merging query; returns it."""
    people = _people(spark, table, compact_every)
    w = messages.writeStream.foreachBatch(lambda df, bid: people.add(_winners(df, run_id), bid)).option(
        "checkpointLocation", checkpoint
    )
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def person_table(spark: SparkSession, table: str) -> DataFrame:
    """The current record of every person."""
    return latest_per_person(_people(spark, table).rows()).select(*LATEST_COLUMNS)
