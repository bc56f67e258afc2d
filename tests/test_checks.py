"""Quality, person and publishing jobs against brute-force Python."""

import collections
import datetime as dt
import json
import math
import os

import pyarrow.parquet as pq
import pytest

from recordline.plans import checks, publishing
from recordline.schema import ZONE_TOPICS
from tests import payload_model as M


def _log(base):
    rows = pq.read_table(os.path.join(base, "topic_messages.parquet")).to_pylist()
    by_pos = {}
    for r in rows:
        by_pos[(r["topic"], r["partition"], r["offset"])] = r
    return rows, by_pos


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    base = os.path.join(data_root, request.param)
    return base, *_log(base)


def _ws(s):
    return s != s.strip() if s else False


def _bad_dt(s):
    import re

    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", s):
        return True
    try:
        dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return True
    return int(s[17:19]) > 59


def _rules(r, zone=True, limit=None):
    bad = []
    zt = {t: f"zona{i}" for i, t in enumerate(ZONE_TOPICS, 1)}
    checks_ = {
        "edad": lambda v: not 18 <= v <= 65,
        "antiguedad_anos": lambda v: not 1 <= v <= 15,
        "ingreso_mensual": lambda v: math.isnan(v) or not 8000 <= v <= 65000,
        "genero": lambda v: v not in ("M", "F"),
        "fecha_registro": _bad_dt,
        "nombre": lambda v: v == "" or _ws(v) or (limit is not None and len(v) > limit),
        "apellido": lambda v: v == "" or _ws(v) or (limit is not None and len(v) > limit),
        "ciudad": lambda v: v == "" or _ws(v) or (limit is not None and len(v) > limit),
    }
    for f, fn in checks_.items():
        if r.get(f) is not None and fn(r[f]):
            bad.append(f)
    if zone and r.get("zona") is not None and r.get("topic_destino") in zt and r["zona"] != zt[r["topic_destino"]]:
        bad.append("zona")
    return bad


def test_field_rule_violations(spark, case):
    base, _, by_pos = case
    want = set()
    for k, r in by_pos.items():
        if k[0] in ZONE_TOPICS and M.accepted(r["value"]):
            rec = M.decode(r["value"])
            for f in _rules(rec):
                want.add((*k, f))
    got = {(g.topic, g.partition, g.offset, g.field) for g in checks.field_rule_violations(spark, base).collect()}
    assert got == want


def test_absent_field_counts(spark, case):
    base, _, by_pos = case
    want = {f: [0, 0, 0] for f, _ in M.FIELDS}
    for k, r in by_pos.items():
        if k[0] not in ZONE_TOPICS:
            continue
        obj = M.strict_parse(r["value"])
        if obj is None:
            continue
        for f, kind in M.FIELDS:
            if f not in obj:
                want[f][0] += 1
            elif obj[f] is None:
                want[f][1] += 1
            elif not M.fits(kind, obj[f]):
                want[f][2] += 1
    got = {g.field: [g.absent, g.nulls, g.mistyped] for g in checks.absent_field_counts(spark, base).collect()}
    assert got == want


def test_key_payload_mismatch_and_misrouted(spark, case):
    base, _, by_pos = case
    want = set()
    for k, r in by_pos.items():
        if k[0] in ZONE_TOPICS and M.accepted(r["value"]):
            i = M.decode(r["value"])["id_persona"]
            key = r["key"]
            if (key is None) != (i is None) or (key is not None and key != str(i).encode()):
                want.add(k)
    got = {(g.topic, g.partition, g.offset) for g in checks.key_payload_mismatch(spark, base).collect()}
    assert got == want
    mis = {(g.topic, g.partition, g.offset): g.topic_destino for g in checks.misrouted_messages(spark, base).collect()}
    for k, td in mis.items():
        assert td is not None and td != k[0]
    assert len(mis) > 0


def test_latest_record_and_completeness(spark, case):
    base, _, by_pos = case
    best = {}
    runs = collections.defaultdict(list)
    for k, r in by_pos.items():
        if k[0] not in ZONE_TOPICS or not M.accepted(r["value"]):
            continue
        rec = M.fill(r["value"], k[0], "presentacion_1")
        runs[rec["demo_id"]].append(rec["id_persona"])
        if M.strict_parse(r["value"]).get("id_persona") is None:
            continue
        person = (rec["demo_id"], rec["id_persona"])
        order = (r["timestamp"], k[2], k[1], k[0])
        if person not in best or order > best[person][0]:
            best[person] = (order, rec)
    got = checks.latest_record_per_person(spark, base).collect()
    assert len(got) == len(best)
    for g in got:
        order, rec = best[(g.demo_id, g.id_persona)]
        assert (g.offset, g.partition, g.topic) == order[1:]
        for f, _ in M.FIELDS:
            assert M.same(getattr(g, f), rec[f])
    comp = {g.demo_id: g for g in checks.run_completeness(spark, base).collect()}
    assert set(comp) == set(runs)
    for d, ids in runs.items():
        nn = [i for i in ids if i is not None]
        g = comp[d]
        assert (g.messages, g.distinct_ids, g.min_id, g.max_id) == (len(ids), len(set(nn)), min(nn, default=None), max(nn, default=None))


def test_validate_person_records(spark, data_root):
    for which in ("sf0.01", "odd"):
        base = os.path.join(data_root, which)
        recs = pq.read_table(os.path.join(base, "person_records.parquet")).to_pylist()
        want = {(r["demo_id"], r["id_persona"], f) for r in recs for f in _rules(r, zone=False, limit=100)}
        got = {(g.demo_id, g.id_persona, g.field) for g in publishing.validate_person_records(spark, base).collect()}
        assert got == want


def test_encode_and_publish(spark, sf001):
    recs = pq.read_table(os.path.join(sf001, "person_records.parquet")).to_pylist()
    people = {(r["demo_id"], r["id_persona"]): r for r in recs}
    enc = publishing.encode_messages(spark, sf001).collect()
    assert len(enc) == len(people)
    for e in enc:
        r = people[(e.demo_id, e.id_persona)]
        assert e.key == str(r["id_persona"]).encode()
        val = json.loads(e.value.decode("utf-8"))
        assert set(val) == set(r)
        for k, v in r.items():
            assert M.same(val[k], v), k
    pub = publishing.publish_person_records(spark, sf001).collect()
    assert len(pub) == len(people)
    for p in pub:
        r = people[(p.demo_id, p.id_persona)]
        k = ((r["id_persona"] - 1) % 5) + 1
        assert p.topic == f"datos-usuarios-zona{k}"
        val = json.loads(p.value.decode("utf-8"))
        assert val["topic_destino"] == p.topic and val["zona"] == f"zona{k}"
        assert len(val) == 16


def test_publish_then_decode_round_trip(spark, sf001):
    from pyspark.sql import functions as F

    from recordline.operators import decode as D
    from recordline.operators.publish import publish_messages
    from recordline.sources.tables import read_table

    recs = read_table(spark, sf001, "person_records").filter(F.col("id_persona").between(-(2**31), 2**31 - 1))
    msgs = publish_messages(recs).withColumn("partition", F.lit(0)).withColumn("offset", F.col("id_persona"))
    dec = D.decode_messages(msgs, keep=("topic",)).collect()
    want = {(r.demo_id, r.id_persona): r for r in recs.collect()}
    assert len(dec) == len(want)
    for d in dec:
        w = want[(d.demo_id, d.id_persona)]
        for f in ("nombre", "apellido", "edad", "genero", "ciudad", "estado", "ocupacion", "nivel_estudios",
                  "ingreso_mensual", "antiguedad_anos", "activo", "fecha_registro"):
            assert M.same(getattr(d, f), getattr(w, f)), f
        assert d.topic == d.topic_destino


def test_sql_script_loads_in_sqlite(spark, sf001, tmp_path):
    import sqlite3

    from recordline.plans import archives

    stmts = [r.statement for r in archives.export_sql_script(spark, sf001, root=str(tmp_path)).collect()]
    con = sqlite3.connect(":memory:")
    con.executescript("\n".join(stmts))
    n, nulls = con.execute("SELECT count(*), sum(ingreso_mensual IS NULL) FROM personas_demo").fetchone()
    assert n == len(stmts) - 1 and nulls >= 0


def test_rejection_reasons(spark, case):
    base, _, by_pos = case
    got = {(g.topic, g.partition, g.offset): (g.reason, tuple(g.fields)) for g in checks.rejection_reasons(spark, base).collect()}
    want_keys = {k for k, r in by_pos.items() if k[0] in ZONE_TOPICS and not M.accepted(r["value"])}
    assert set(got) == want_keys
    for k, (reason, fields) in got.items():
        raw = by_pos[k]["value"]
        if reason == "null_value":
            assert raw is None
        elif reason == "invalid_utf8":
            with pytest.raises(UnicodeDecodeError):
                raw.decode("utf-8")
        elif reason == "mistyped_field":
            obj = M.strict_parse(raw)
            assert obj is not None
            assert list(fields) == [f for f, kind in M.FIELDS if f in obj and not M.fits(kind, obj[f])]
        else:
            assert M.strict_parse(raw) is None
    assert {r for r, _ in got.values()} >= {"not_a_json_object", "mistyped_field", "text_after_object", "invalid_utf8"}


def test_lateness_by_topic(spark, case):
    base, _, by_pos = case
    got = {g.topic: g for g in checks.lateness_by_topic(spark, base).collect()}
    parts = collections.defaultdict(list)
    for (t, p, o), r in by_pos.items():
        parts[(t, p)].append((o, r["timestamp"]))
    delays = collections.defaultdict(list)
    for (t, p), rows in parts.items():
        rows.sort()
        top = None
        for o, ts in rows:
            if top is not None and top > ts:
                delays[t].append((top - ts) // dt.timedelta(microseconds=1))
            top = ts if top is None else max(top, ts)
    assert set(got) == {t for t, _ in parts}
    for t, g in got.items():
        assert g.messages == sum(len(v) for (tt, _), v in parts.items() if tt == t)
        assert g.late_messages == len(delays[t])
        if delays[t]:
            assert g.max_delay_us == max(delays[t]) and g.p50_delay_us in delays[t]


def test_person_zone_conflicts(spark, case):
    base, _, by_pos = case
    zones = collections.defaultdict(set)
    counts = collections.Counter()
    for k, r in by_pos.items():
        if k[0] not in ZONE_TOPICS or not M.accepted(r["value"]):
            continue
        rec = M.decode(r["value"])
        if rec["id_persona"] is None or rec["zona"] is None:
            continue
        person = (rec["demo_id"], rec["id_persona"])
        zones[person].add(rec["zona"])
        counts[person] += 1
    want = {p: (sorted(z), counts[p]) for p, z in zones.items() if len(z) > 1}
    got = {(g.demo_id, g.id_persona): (list(g.zones), g.messages) for g in checks.person_zone_conflicts(spark, base).collect()}
    assert got == want


def test_person_zone_conflicts_small(spark):
    from recordline.operators import quality as Q

    # made-up messages: person (r, 1) appears in two zones, (r, 2) in one, (s, 1) once
    rows = [
        (b'{"id_persona": 1, "demo_id": "r", "zona": "zona1"}', "datos-usuarios-zona1", 0, 0),
        (b'{"id_persona": 1, "demo_id": "r", "zona": "zona2"}', "datos-usuarios-zona2", 0, 0),
        (b'{"id_persona": 1, "demo_id": "r", "zona": "zona2"}', "datos-usuarios-zona2", 0, 0),
        (b'{"id_persona": 2, "demo_id": "r", "zona": "zona2"}', "datos-usuarios-zona2", 0, 1),
        (b'{"id_persona": 1, "demo_id": "s", "zona": "zona3"}', "datos-usuarios-zona3", 0, 0),
        (b'{"id_persona": 1, "demo_id": "r", "zona": "zona9", "edad": "x"}', "datos-usuarios-zona3", 0, 1),
    ]
    df = spark.createDataFrame(rows, "value binary, topic string, partition int, offset bigint")
    got = [(r.demo_id, r.id_persona, list(r.zones), r.messages) for r in Q.person_zone_conflicts(df).collect()]
    assert got == [("r", 1, ["zona1", "zona2"], 2)]
