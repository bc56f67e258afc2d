"""Aggregates checked against brute-force Python over the decoded rows."""

import collections
import math
import os
import unicodedata

import pytest

from recordline.operators import decode as D
from recordline.plans import analysis as J
from recordline.schema import ZONE_TOPICS
from recordline.sources.messages import message_log


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_root):
    base = os.path.join(data_root, request.param)
    log = message_log(spark, base)
    dec = D.decode_messages(log, keep=("topic", "partition", "offset")).collect()
    return base, [r for r in dec if r.topic in ZONE_TOPICS], log.collect()


def _close(a, b):
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=1e-12)


def test_count_by_zone(spark, case):
    base, rows, _ = case
    want = collections.Counter()
    for r in rows:
        want[(r.zona, r.topic_destino)] += r.id_persona is not None
    got = J.count_by_zone(spark, base).collect()
    assert {(g.zona, g.topic_destino): g.total_registros for g in got} == dict(want)
    keys = [(g.zona is not None, g.zona or "", g.topic_destino is not None, g.topic_destino or "") for g in got]
    assert keys == sorted(keys)


def _means(rows, key, skip_nan=False):
    vals = collections.defaultdict(list)
    ids = collections.Counter()
    for r in rows:
        k = key(r)
        vals[k]
        ids[k] += r.id_persona is not None
        x = r.ingreso_mensual
        if x is None or (skip_nan and (math.isnan(x) or math.isinf(x))):
            continue
        vals[k].append(x)
    out = {}
    for k, xs in vals.items():
        if not xs:
            m = None
        elif any(math.isnan(x) for x in xs):
            m = float("nan")
        else:
            m = math.fsum(xs) / len(xs)
        out[k] = (m, ids[k])
    return out


def test_mean_income_by_state(spark, case):
    base, rows, _ = case
    want = _means(rows, lambda r: r.estado)
    got = J.mean_income_by_state(spark, base).collect()
    assert len(got) == len(want)
    for g in got:
        m, n = want[g.estado]
        assert _close(g.promedio_ingreso, m) and g.total_personas == n, g
    # order: NaN first, then descending, nulls last; ties by state
    def rank(g):
        p = g.promedio_ingreso
        return (0 if p is not None and math.isnan(p) else 1 if p is not None else 2, -(p or 0) if p is not None and not math.isnan(p) else 0, g.estado is not None, g.estado or "")
    assert [rank(g) for g in got] == sorted(rank(g) for g in got)
    top = J.top_states_by_income(spark, base).collect()
    assert [t.estado for t in top] == [g.estado for g in got[:10]]


def test_clean_state(spark, case):
    base, rows, _ = case

    def fold(s):
        if s is None:
            return None
        s = " ".join(unicodedata.normalize("NFC", s).split()).lower()
        return s or None

    want = _means(rows, lambda r: fold(r.estado), skip_nan=True)
    got = J.mean_income_by_clean_state(spark, base).collect()
    assert {g.estado_clean for g in got} == set(want)
    for g in got:
        m, n = want[g.estado_clean]
        assert _close(g.promedio_ingreso, m) and g.total_personas == n


def test_people(spark, case):
    base, rows, _ = case
    people = collections.defaultdict(set)
    for r in rows:
        people[r.zona]
        if r.id_persona is not None:
            people[r.zona].add((r.demo_id, r.id_persona))
    got = {g.zona: g.people for g in J.distinct_people_by_zone(spark, base).collect()}
    assert got == {k: len(v) for k, v in people.items()}
    est = {g.zona: g.people_estimate for g in J.approx_distinct_people_by_zone(spark, base).collect()}
    assert set(est) == set(got)
    for k, v in got.items():
        assert abs(est[k] - v) <= 0.05 * v


def test_run_and_zone(spark, case):
    base, rows, _ = case
    want = collections.Counter()
    for r in rows:
        want[(r.demo_id, r.zona)] += r.id_persona is not None
    got = {(g.demo_id, g.zona): g.total_registros for g in J.count_by_run_and_zone(spark, base).collect()}
    assert got == dict(want)


def test_quantiles(spark, case):
    base, rows, _ = case
    vals = collections.defaultdict(list)
    for r in rows:
        if r.ingreso_mensual is not None and not math.isnan(r.ingreso_mensual):
            vals[r.estado].append(r.ingreso_mensual)
    got = J.approx_income_quantiles_by_state(spark, base).collect()
    assert {g.estado for g in got} == set(vals)
    for g in got:
        xs = sorted(vals[g.estado])
        n = len(xs)
        for q, v in ((0.25, g.p25), (0.5, g.p50), (0.75, g.p75)):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(rk - exact) for rk in ranks) <= 0.01 * n + 1


def test_tallies_and_progress(spark, case):
    base, rows, raw = case
    counts = collections.Counter(r.topic for r in raw)
    got = {g.topic: g.messages for g in J.topic_tally(spark, base).collect()}
    assert got == {t: counts.get(t, 0) for t in ZONE_TOPICS}
    wide = J.topic_tally_wide(spark, base).collect()
    assert len(wide) == 1
    w = wide[0]
    assert [w.zona1, w.zona2, w.zona3, w.zona4, w.zona5] == [counts.get(t, 0) for t in ZONE_TOPICS]
    assert w.total == sum(counts.get(t, 0) for t in ZONE_TOPICS)
    prog = collections.defaultdict(list)
    for r in rows:
        prog[(r.topic, r.partition)].append(r)
    got = J.partition_progress(spark, base).collect()
    assert len(got) == len(prog)
    for g in got:
        rs = prog[(g.topic, g.partition)]
        last = max(rs, key=lambda r: r.offset)
        assert (g.received, g.last_offset, g.last_id) == (len(rs), last.offset, last.id_persona)


def test_top_keys(spark, case):
    base, _, raw = case
    counts = collections.defaultdict(collections.Counter)
    for r in raw:
        if r.key is not None:
            counts[r.topic][bytes(r.key)] += 1
    want = set()
    for t, c in counts.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        for i, (k, n) in enumerate(ranked, 1):
            want.add((t, i, k, n))
    got = {(g.topic, g.rank, bytes(g.key), g.messages) for g in J.top_keys_by_topic(spark, base).collect()}
    assert got == want


def test_people_sketches_merge(spark, case):
    from recordline.operators import aggregates as A
    from recordline.sources.messages import message_log

    base, rows, _ = case
    dec = A.zone_decoded(message_log(spark, base), ("zona", "demo_id", "id_persona"), keep=("offset",))
    halves = A.people_sketches(dec.filter("offset % 2 = 0")).unionByName(A.people_sketches(dec.filter("offset % 2 = 1")))
    est = {r.zona: r.people_estimate for r in A.merge_people_sketches(halves).collect()}
    exact = {r.zona: r.people for r in J.distinct_people_by_zone(spark, base).collect()}
    assert set(est) == set(exact)
    for z, v in exact.items():
        assert abs(est[z] - v) <= 0.05 * v
