"""Streaming jobs: stream equals batch for any split, restarts resume, caps hold."""

import math
import os
import threading
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from recordline.operators import aggregates as A
from recordline.operators import positions as Pos
from recordline.schema import POSITION, ZONE_TOPICS
from recordline.sources.messages import message_log, message_stream
from recordline.streaming import live as L
from recordline.streaming import upsert as U


def _split(src_dir, dst, parts, start=0, stop=None):
    """Copy the log into ``parts`` files (rows in file order), optionally only slices start..stop."""
    t = pq.read_table(os.path.join(src_dir, "topic_messages.parquet"))
    size = math.ceil(t.num_rows / parts)
    os.makedirs(dst, exist_ok=True)
    for i in range(parts)[start:stop]:
        pq.write_table(t.slice(i * size, size), os.path.join(dst, f"part-{i:04d}.parquet"))
        time.sleep(0.01)
    return t.num_rows


def _rows(df):
    return sorted((tuple("nan" if isinstance(v, float) and v != v else v for v in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("parts", [1, 2, 4])
def test_live_tables_equal_batch(spark, sf001, tmp_path, parts):
    src = str(tmp_path / "log")
    _split(sf001, src, parts)
    batch = message_log(spark, sf001)
    for name, fn in [
        (L.ZONE_QUERY, lambda m: A.count_by_zone(A.zone_decoded(m, ("zona", "topic_destino", "id_persona")))),
        (L.STATE_QUERY, lambda m: A.mean_income_by_state(A.zone_decoded(m, ("estado", "ingreso_mensual", "id_persona")))),
        (L.TALLY_QUERY, A.topic_tally),
        (L.PROGRESS_QUERY, A.partition_progress),
    ]:
        stream = message_stream(spark, src, max_files_per_trigger=1)
        q = L.start_live(L.LIVE_QUERIES[name](stream), name, str(tmp_path / f"ck-{name}"), trigger={"availableNow": True})
        q.awaitTermination()
        assert q.exception() is None
        got = spark.table(name)
        if name in (L.ZONE_QUERY, L.STATE_QUERY):
            want = fn(batch).collect()
            g = got.collect()
            assert [tuple(r)[0] for r in g] == [tuple(r)[0] for r in want]
        assert _rows(got) == _rows(fn(batch))


def test_restart_keeps_totals_and_tail(spark, sf001, tmp_path):
    src = str(tmp_path / "log")
    _split(sf001, src, 4, 0, 2)
    ck = str(tmp_path / "ck")
    q = L.start_live(L.zone_counts(message_stream(spark, src)), L.ZONE_QUERY, ck, trigger={"availableNow": True})
    q.awaitTermination()
    _split(sf001, src, 4, 2, 4)
    q = L.start_live(L.zone_counts(message_stream(spark, src)), L.ZONE_QUERY, ck, trigger={"availableNow": True})
    q.awaitTermination()
    batch = A.count_by_zone(A.zone_decoded(message_log(spark, sf001), ("zona", "topic_destino", "id_persona")))
    assert _rows(spark.table(L.ZONE_QUERY)) == _rows(batch)

    # A new query started at the tail sees only messages after the recorded end.
    tail_src = str(tmp_path / "tail")
    _split(sf001, tail_src, 4, 0, 3)
    ends = L.end_offsets(spark.read.parquet(tail_src))
    _split(sf001, tail_src, 4, 3, 4)
    stream = L.from_tail(message_stream(spark, tail_src), ends)
    q = L.start_live(A.topic_tally(stream), "tail_tally", str(tmp_path / "ck2"), trigger={"availableNow": True})
    q.awaitTermination()
    full = spark.read.parquet(tail_src)
    later = full.join(ends, on=["topic", "partition"], how="left").filter(
        F.col("_end").isNull() | (F.col("offset") > F.col("_end"))
    )
    assert _rows(spark.table("tail_tally")) == _rows(A.topic_tally(later))


def test_upsert_equals_latest(spark, odd_dir, tmp_path):
    src = str(tmp_path / "log")
    _split(odd_dir, src, 3)
    root = str(tmp_path / "people")
    q = U.upsert_person_table(spark, message_stream(spark, src, max_files_per_trigger=1), f"{root}/t", f"{root}/ck",
                              trigger={"availableNow": True}, compact_every=2)
    q.awaitTermination()
    assert q.exception() is None
    got = U.person_table(spark, f"{root}/t")
    want = Pos.latest_record_per_person(message_log(spark, odd_dir))
    assert _rows(got) == _rows(want)
    # replaying a batch leaves the table unchanged
    U.merge_batch(spark, spark.read.parquet(os.path.join(src, "part-0000.parquet")), 0, f"{root}/t", compact_every=2)
    assert _rows(U.person_table(spark, f"{root}/t")) == _rows(want)


def test_start_at_tail_of_a_table_folder(spark, sf001, tmp_path):
    table = tmp_path / "tables" / "topic_messages.parquet"
    _split(sf001, str(table), 4, 0, 3)
    ck = str(tmp_path / "ck-tail")
    base = str(tmp_path / "tables")
    ends = L.end_offsets(spark.read.parquet(str(table))).collect()

    def run():
        stream = L.log_stream(spark, base, starting="latest", checkpoint=ck)
        q = L.start_live(A.topic_tally(stream), "tail_folder", ck, trigger={"availableNow": True})
        q.awaitTermination()
        assert q.exception() is None
        return {r.topic: r.messages for r in spark.table("tail_folder").collect()}

    assert set(run().values()) == {0}
    _split(sf001, str(table), 4, 3, 4)
    got = run()
    end = {(r.topic, r.partition): r._end for r in ends}
    later = [r for r in pq.read_table(str(table)).to_pylist()
             if r["offset"] > end.get((r["topic"], r["partition"]), -1)]
    want = {t: sum(1 for r in later if r["topic"] == t) for t in ZONE_TOPICS}
    assert got == want and sum(want.values()) > 0


def test_live_job_reports_the_first_failure(spark, sf001, tmp_path):
    src = str(tmp_path / "log")
    _split(sf001, src, 2)
    stream = message_stream(spark, src)
    job = L.LiveJob(spark)
    job.queries["fine"] = L.start_live(L.zone_counts(stream), "fine", str(tmp_path / "c1"), trigger={"processingTime": "1 second"})
    # made up for the test: a query that fails on its first batch
    broken = stream.select(F.assert_true(F.lit(False), "broken query").alias("x")).groupBy("x").count()
    job.queries["broken"] = L.start_live(broken, "broken", str(tmp_path / "c2"))
    with pytest.raises(Exception, match="broken query"):
        job.await_all()
    job.queries["fine"].awaitTermination(30)
    assert not job.queries["fine"].isActive


def test_person_table_after_a_first_batch_without_records(spark, sf001, tmp_path):
    table, log = str(tmp_path / "people"), spark.read.parquet(os.path.join(sf001, "topic_messages.parquet"))
    U.merge_batch(spark, log.limit(0), 0, table)
    assert U.person_table(spark, table).count() == 0
    U.merge_batch(spark, log, 1, table)
    assert _rows(U.person_table(spark, table)) == _rows(Pos.latest_record_per_person(message_log(spark, sf001)))
