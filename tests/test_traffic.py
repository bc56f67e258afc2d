"""Hourly traffic and handled positions: repeats, late messages and restarts change nothing."""

import os
import random

import duckdb
import pyarrow.parquet as pq

from recordline.operators.decode import reject_malformed_messages
from recordline.plans import checks
from recordline.schema import POSITION
from recordline.sources.messages import message_log
from recordline.streaming import traffic
from recordline.streaming import upsert as U
from recordline.streaming.handled import HandledPositions
from recordline.streaming.merged import MergedTable


def _rows(df):
    return sorted((tuple(map(str, r)) for r in df.collect()))


def test_handled_positions(spark, tmp_path):
    handled = HandledPositions(spark, str(tmp_path / "h"))
    handled.table.compact_every = 2
    rng, seen = random.Random(3), set()
    for batch in range(7):
        rows = {(rng.choice("ab"), rng.randrange(2), rng.choice([0, 1, 32768, 32769, 65536, rng.randrange(10**5)])) for _ in range(300)}
        df = spark.createDataFrame([(*r, "x") for r in rows], "topic string, partition int, offset long, bits string")
        for _ in range(2):  # a batch that runs again finds the same
            assert {tuple(r)[:3] for r in handled.unseen(df, batch).collect()} == rows - seen
            handled.add(df, batch)
        seen |= rows
    changes = {p.name for p in (tmp_path / "h" / "changes").iterdir()}
    assert changes == {"batch_id=4", "batch_id=5", "batch_id=6"}  # what two bases hold is gone
    assert handled.unseen(df.limit(0), 9).count() == 0


def test_stream_keeps_a_person_table_built_in_batch_current(spark, odd_dir, tmp_path):
    table, log = str(tmp_path / "people"), message_log(spark, odd_dir, decoding=False)
    built = _rows(checks.latest_record_per_person(spark, odd_dir, table=table))
    U.merge_batch(spark, log.limit(5), 0, table)
    assert _rows(U.person_table(spark, table)) == built


def test_merged_table_without_batches(spark, tmp_path):
    schema = spark.range(0).schema
    assert MergedTable(spark, str(tmp_path / "none"), schema, lambda df: df).rows().count() == 0
