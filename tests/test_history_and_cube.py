"""Versions of person records and the income cube, against plain loops over all rows."""

import math
import random
import statistics
from collections import defaultdict
from itertools import groupby

from pyspark.sql import functions as F
from recordline.operators import positions as Pos
from recordline.operators.cube import DIMENSIONS, income_cube
from recordline.operators.history import person_versions
from recordline.plans import checks
from recordline.schema import FIELD_NAMES, RECORD_SCHEMA
from recordline.sources.messages import message_log


def _versions(records):
    """By definition; records as text, since NaN differs from itself."""
    by_time = lambda r: (r.timestamp, r.offset, r.partition, r.topic)
    people, out = defaultdict(dict), []
    for r in records:
        people[r.demo_id, r.id_persona][by_time(r)] = r
    for own in people.values():
        ordered = [own[k] for k in sorted(own)]
        runs = [list(run) for _, run in groupby(ordered, lambda r: str([r[n] for n in FIELD_NAMES]))]
        for k, run in enumerate(runs):
            until = runs[k + 1][0].timestamp if k + 1 < len(runs) else None
            out.append(str([*(run[0][n] for n in FIELD_NAMES), k + 1, run[0].timestamp, until, len(run)]))
    return sorted(out)


def test_history_has_every_version(spark, odd_dir):
    records = Pos.identified_records(message_log(spark, odd_dir), "r")
    want = _versions(records.collect())
    for size in (1 << 18, 7):
        assert sorted(str(list(r)) for r in person_versions(records.union(records), size).collect()) == want
    table = checks.person_history(spark, odd_dir)
    last = table.filter("valid_to is null").select(*FIELD_NAMES).collect()
    current = checks.latest_record_per_person(spark, odd_dir).select(*FIELD_NAMES).collect()
    assert sorted(map(str, last)) == sorted(map(str, current))
    assert max(r.version for r in table.collect()) > 3


def test_history_shuffles_records_once(spark):
    fields = [F.lit(None).cast(f.dataType).alias(f.name) for f in RECORD_SCHEMA if f.name not in ("demo_id", "id_persona")]
    place = [F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"), F.timestamp_seconds("id").alias("timestamp")]
    person = [F.lit(None).cast("string").alias("demo_id"), (F.col("id") % 3).cast("int").alias("id_persona")]
    versions = person_versions(spark.range(30).select(*place, *person, *fields))
    assert versions._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert sorted((r.id_persona, r.version, r.messages, r.valid_to) for r in versions.collect()) == [(k, 1, 10, None) for k in range(3)]


def _same(df, want):
    got = {tuple(r)[:4]: tuple(r)[4:] for r in df.collect()}
    assert got.keys() == want.keys()
    for key, (people, mean, median) in want.items():
        assert got[key][0] == people and got[key][2] == median, key
        assert (got[key][1] is None) == (mean is None) and (mean is None or math.isclose(got[key][1], mean, rel_tol=1e-12)), key
