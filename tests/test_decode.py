import os

import pyarrow.parquet as pq
import pytest

from recordline.operators import decode as D
from recordline.schema import FIELD_NAMES, ZONE_TOPICS
from recordline.sources.messages import message_log
from tests import payload_model as M


def _rows(path):
    t = pq.read_table(os.path.join(path, "topic_messages.parquet"), columns=["value", "topic", "partition", "offset"])
    out = {}
    for r in t.to_pylist():
        out[(r["topic"], r["partition"], r["offset"])] = r["value"]
    return out


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_acceptance_matches_model(spark, data_root, which):
    base = os.path.join(data_root, which)
    raw = _rows(base)
    got = {
        (r.topic, r.partition, r.offset)
        for r in D.reject_malformed_messages(message_log(spark, base)).collect()
    }
    want = {k for k, v in raw.items() if k[0] in ZONE_TOPICS and not M.accepted(v)}
    assert got == want
    assert len(want) > 50


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_decode_matches_model(spark, data_root, which):
    base = os.path.join(data_root, which)
    raw = _rows(base)
    df = D.decode_messages(message_log(spark, base))
    checked = 0
    for r in df.dropDuplicates(["topic", "partition", "offset"]).collect():
        k = (r.topic, r.partition, r.offset)
        try:
            want = M.decode(raw[k])
        except M.Open:
            continue
        for f in FIELD_NAMES:
            assert M.same(getattr(r, f), want[f]), (k, f, getattr(r, f), want[f], raw[k])
        checked += 1
    assert checked > 0.95 * len(raw)


def test_decode_keeps_every_row(spark, sf001):
    log = message_log(spark, sf001)
    assert D.decode_messages(log).count() == log.count()


def test_fill_matches_model(spark, data_root):
    base = os.path.join(data_root, "odd")
    raw = _rows(base)
    got = D.fill_absent_fields(message_log(spark, base), run_id="r9").collect()
    want_keys = {k for k, v in raw.items() if k[0] in ZONE_TOPICS and M.accepted(v)}
    assert {(r.topic, r.partition, r.offset) for r in got} == want_keys
    for r in got:
        k = (r.topic, r.partition, r.offset)
        want = M.fill(raw[k], r.topic, "r9")
        for f in FIELD_NAMES:
            assert M.same(getattr(r, f), want[f]), (k, f)


# Payloads made up for the test, many deliberately malformed: (bytes, accepted, decoded fields or None if open).
EDGE = [
    (b"{}", True, {}),
    (b'{"edad": null}', True, {}),
    (b'{"id_persona": 1, "extra": 2}', True, {"id_persona": 1}),
    (b'{"ingreso_mensual": 2}', True, {"ingreso_mensual": 2.0}),
    (b'{"nombre": 5}', True, {"nombre": "5"}),
    (b'{"nombre": true}', False, {}),
    (b'{"edad": "7", "nombre": "a"}', False, {"nombre": "a"}),
    (b'{"edad": 7.0}', False, {}),
    (b'{"id_persona": 3000000000}', False, {}),
    (b'{"activo": 1}', False, {}),
    (b'{"edad": 1, "edad": 2}', True, {"edad": 2}),
    (b'{"edad": 2, "edad": "x"}', False, {}),
    (b'{"ingreso_mensual": "NaN"}', False, {}),
    (b"{'edad': 1}", False, None),
    (b'{"edad": 1} x', False, None),
    (b'{"edad": 1} {"edad": 2}', False, None),
    (b'{"edad": 1}]', False, None),
    (b'{"edad": 1', False, {}),
    (b'[{"edad": 1}]', False, {}),
    (b"null", False, {}),
    (b"", False, {}),
    (b'"texto"', False, {}),
    (b'{"nombre": "a\nb"}', False, {}),
    (b' {"edad": 3} ', True, {"edad": 3}),
    (b'{"edad": NaN}', False, {}),
    (b'{"x": Infinity}', False, {}),
    (b'{"nombre": "Bego\xf1a"}', False, None),
]


def test_edge_payloads(spark):
    rows = [(v, "datos-usuarios-zona1", 0, i) for i, (v, _, _) in enumerate(EDGE)]
    rows.append((None, "datos-usuarios-zona1", 0, len(EDGE)))
    df = spark.createDataFrame(rows, "value binary, topic string, partition int, offset bigint")
    rejected = {r.offset for r in D.reject_malformed_messages(df).collect()}
    dec = {r.offset: r for r in D.decode_messages(df).collect()}
    for i, (v, ok, fields) in enumerate(EDGE):
        assert (i not in rejected) == ok, v
        if fields is None:
            continue
        for f in FIELD_NAMES:
            assert getattr(dec[i], f) == fields.get(f), (v, f)
    assert len(EDGE) in rejected


def test_nan_income_accepted(spark):
    # a made-up payload with a bare NaN income
    df = spark.createDataFrame(
        [(b'{"ingreso_mensual": NaN, "edad": 3}', "datos-usuarios-zona2", 1, 5)],
        "value binary, topic string, partition int, offset bigint",
    )
    assert D.reject_malformed_messages(df).count() == 0
    r = D.fill_absent_fields(df).collect()[0]
    assert r.ingreso_mensual != r.ingreso_mensual
    assert r.zona == "datos-usuarios-zona2" and r.demo_id == "presentacion_1" and r.nombre == ""
    c = D.conform_sql_types(D.fill_absent_fields(df)).collect()[0]
    assert c.ingreso_sql is None and c.fits_sql is False


def test_conform_sql_types(spark):
    from decimal import Decimal

    # made-up payloads at the edges of the SQL column limits
    vals = [
        (b'{"ingreso_mensual": 2.675, "genero": "M"}', Decimal("2.68"), True),
        (b'{"ingreso_mensual": -2.675}', Decimal("-2.68"), True),
        (b'{"ingreso_mensual": 123456789.5}', None, False),
        (b'{"ingreso_mensual": 99999999.994}', Decimal("99999999.99"), True),
        (b'{"ingreso_mensual": null}', None, True),
        (b'{"genero": "MMMMMMMMMMM"}', Decimal("0.00"), False),
        ('{"genero": "ÁÁÁÁÁÁÁÁÁÁ"}'.encode(), Decimal("0.00"), True),
        (b'{"nombre": " ' + b"a" * 99 + b'"}', Decimal("0.00"), True),
        (b'{"nombre": " ' + b"a" * 100 + b'"}', Decimal("0.00"), False),
    ]
    df = spark.createDataFrame(
        [(v, "datos-usuarios-zona1", 0, i) for i, (v, _, _) in enumerate(vals)],
        "value binary, topic string, partition int, offset bigint",
    )
    got = {r.offset: r for r in D.conform_sql_types(D.fill_absent_fields(df)).collect()}
    for i, (_, dec, fit) in enumerate(vals):
        assert got[i].ingreso_sql == dec, i
        assert got[i].fits_sql == fit, i
