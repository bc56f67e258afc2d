"""Archive writers round-trip; archive readers against Python's json and csv modules."""

import collections
import csv
import decimal
import glob
import io
import json
import os

import duckdb
import pyarrow.parquet as pq
import pytest

from recordline.operators import decode as D
from recordline.plans import archives as A
from recordline.schema import FIELD_NAMES
from recordline.sources.messages import message_log
from tests import payload_model as M


def _key(r):
    return tuple(("nan" if isinstance(v, float) and v != v else v) for v in r)


@pytest.mark.parametrize("fmt", ["json", "csv"])
def test_archive_round_trip(spark, odd_dir, tmp_path, fmt):
    filled = D.fill_absent_fields(message_log(spark, odd_dir), "r1").select(*FIELD_NAMES).collect()
    job = A.archive_json_lines if fmt == "json" else A.archive_csv
    back = job(spark, odd_dir, run_id="r1", subscriber="s1", root=str(tmp_path)).collect()
    assert sorted(map(_key, back), key=repr) == sorted(map(_key, filled), key=repr)
    files = glob.glob(str(tmp_path / "r1" / "s1" / fmt / "part-*"))
    assert files
    if fmt == "csv":
        for f in files:
            with open(f, encoding="utf-8") as fh:
                assert fh.readline().rstrip("\n") == ",".join(FIELD_NAMES)


def test_text_survives_every_sink(spark, tmp_path):
    # Made-up payloads carrying hard text: quotes, accents, newlines, spaces, backslash, empty.
    texts = ["O'Neil", "Núñez", 'a"b,c', " lead", "trail ", "x\ny", "back\\slash", "", "cr\rlf"]
    rows = [
        (json.dumps({"id_persona": i, "nombre": t, "apellido": None}).encode(), "datos-usuarios-zona1", 0, i)
        for i, t in enumerate(texts)
    ]
    src = tmp_path / "src"
    spark.createDataFrame(rows, "value binary, topic string, partition int, offset bigint").selectExpr(
        "CAST(NULL AS BINARY) AS key", "value", "topic", "partition", "offset",
        "TIMESTAMP'2026-03-01 00:00:00' AS timestamp", "0 AS timestampType",
    ).coalesce(1).write.parquet(str(src / "topic_messages.parquet"))
    for job in (A.archive_json_lines, A.archive_csv):
        back = {r.id_persona: r for r in job(spark, str(src), root=str(tmp_path / "out")).collect()}
        for i, t in enumerate(texts):
            assert back[i].nombre == t and back[i].apellido is None
    stmts = [r.statement for r in A.export_sql_script(spark, str(src), root=str(tmp_path / "out2")).collect()]
    con = duckdb.connect()
    for s in stmts:
        con.execute(s)
    got = dict(con.execute("SELECT id_persona, nombre FROM personas_demo").fetchall())
    assert got == dict(enumerate(texts))


def test_sql_script_loads(spark, odd_dir, tmp_path):
    stmts = [r.statement for r in A.export_sql_script(spark, odd_dir, run_id="r1", root=str(tmp_path)).collect()]
    assert stmts[0].startswith("CREATE TABLE IF NOT EXISTS personas_demo (id_persona INT, demo_id VARCHAR(100)")
    assert all(s.startswith("INSERT INTO personas_demo (id_persona, demo_id,") for s in stmts[1:])
    con = duckdb.connect()
    con.execute(stmts[0].replace("VARCHAR(100)", "VARCHAR").replace("VARCHAR(10)", "VARCHAR").replace("VARCHAR(30)", "VARCHAR"))
    con.execute("\n".join(stmts[1:]))
    got = con.execute("SELECT * FROM personas_demo").fetchall()
    filled = D.fill_absent_fields(message_log(spark, odd_dir), "r1").select(*FIELD_NAMES).collect()
    assert len(got) == len(filled) == len(stmts) - 1

    def norm(r):
        out = []
        for f, v in zip(FIELD_NAMES, r):
            if f == "ingreso_mensual" and v is not None:
                v = None if v != v else decimal.Decimal(str(v)).quantize(decimal.Decimal("0.01"), decimal.ROUND_HALF_UP)
            out.append(v)
        return tuple(out)

    assert sorted(map(norm, filled), key=repr) == sorted((tuple(r) for r in got), key=repr)
    # the script files themselves, concatenated in name order, also load
    text = "\n".join(open(f, encoding="utf-8").read() for f in sorted(glob.glob(str(tmp_path / "r1" / "*" / "sql" / "part-*"))))
    con2 = duckdb.connect()
    con2.execute(text)
    assert con2.execute("SELECT count(*) FROM personas_demo").fetchone()[0] == len(filled)


def _lines(base):
    rows = pq.read_table(os.path.join(base, "archive_lines.parquet")).to_pylist()
    files = collections.defaultdict(list)
    for r in rows:
        files[r["file_name"]].append((r["line_no"], r["line"]))
    return {f: sorted(v) for f, v in files.items()}


def _py_csv(files):
    out = {}
    for f, ls in files.items():
        if not f.endswith(".csv"):
            continue
        text = "\n".join(l for _, l in ls)
        # map record starts back to line numbers by counting newlines consumed
        starts = [n for n, _ in ls]
        reader = csv.reader(io.StringIO(text, newline=""))
        line_idx = 0
        for rec in reader:
            first = starts[line_idx]
            consumed = reader.line_num
            line_idx = consumed
            if rec == list(FIELD_NAMES) or len(rec) != 16:
                continue
            vals = {}
            ok = True
            for (name, kind), raw in zip(M.FIELDS, rec):
                if kind == "text":
                    vals[name] = raw
                elif raw == "":
                    vals[name] = None
                elif kind == "bool":
                    if raw in ("True", "true"):
                        vals[name] = True
                    elif raw in ("False", "false"):
                        vals[name] = False
                    else:
                        ok = False
                else:
                    try:
                        vals[name] = int(raw) if kind == "int" else float(raw)
                    except ValueError:
                        ok = False
            if ok:
                out[(f, first)] = vals
    return out


@pytest.mark.parametrize("which", ["sf0.01", "sf0.1"])
def test_reload_archives(spark, data_root, which):
    base = os.path.join(data_root, which)
    files = _lines(base)
    want_json = {}
    for f, ls in files.items():
        if f.endswith(".json"):
            for n, l in ls:
                if M.strict_parse(l.encode("utf-8")) is not None:
                    want_json[(f, n)] = M.decode(l.encode("utf-8"))
    got = {(r.file_name, r.line_no): r for r in A.reload_json_archive(spark, base).collect()}
    assert set(got) == set(want_json)
    for k, r in got.items():
        for f in FIELD_NAMES:
            assert M.same(getattr(r, f), want_json[k][f])
    want_csv = _py_csv(files)
    got = {(r.file_name, r.line_no): r for r in A.reload_csv_archive(spark, base).collect()}
    assert set(got) == set(want_csv)
    for k, r in got.items():
        for f in FIELD_NAMES:
            assert M.same(getattr(r, f), want_csv[k][f]), (k, f)
    # replays and agreement, from the same brute-force records
    recs = [(f, n, v) for (f, n), v in list(want_json.items()) + list(want_csv.items()) if v["id_persona"] is not None]
    groups = collections.defaultdict(list)
    for f, n, v in recs:
        groups[(f, v["demo_id"], v["id_persona"])].append(n)
    got = {(r.file_name, r.demo_id, r.id_persona): (r.first_line_no, r.copies) for r in A.dedupe_archive_replays(spark, base).collect()}
    assert got == {k: (min(v), len(v)) for k, v in groups.items()}
    stems = collections.defaultdict(lambda: collections.defaultdict(set))
    for f, _, v in recs:
        stem, ext = f.rsplit(".", 1)
        stems[stem][ext].add((v["demo_id"], v["id_persona"]))
    exts = collections.defaultdict(set)
    for f in files:
        stem, ext = f.rsplit(".", 1)
        exts[stem].add(ext)
    want = set()
    for stem, by in stems.items():
        if exts[stem] >= {"json", "csv"}:
            for p in by["json"] - by["csv"]:
                want.add((stem, *p, "csv"))
            for p in by["csv"] - by["json"]:
                want.add((stem, *p, "json"))
    got = {(r.stem, r.demo_id, r.id_persona, r.missing_from) for r in A.archive_format_agreement(spark, base).collect()}
    assert got == want


def test_republish(spark, sf001):
    files = _lines(sf001)
    first = {}
    for f, ls in files.items():
        if f.endswith(".json"):
            for n, l in ls:
                if M.strict_parse(l.encode()) is None:
                    continue
                v = M.decode(l.encode())
                k = (f, v["demo_id"], v["id_persona"])
                if v["id_persona"] is not None and (k not in first or n < first[k][0]):
                    first[k] = (n, v)
    want = {(f, n) for (f, _, _), (n, v) in first.items() if v["topic_destino"] in {f"datos-usuarios-zona{i}" for i in range(1, 6)}}
    got = A.republish_archive(spark, sf001).collect()
    assert {(r.file_name, r.first_line_no) for r in got} == want
    for r in got:
        v = json.loads(r.value)
        assert r.key == str(v["id_persona"]).encode() and r.topic == v["topic_destino"] and len(v) == 16


def test_archive_quarantine_complements_readers(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    q = A.archive_quarantine(spark, base).collect()
    kept = {(r.file_name, r.line_no) for r in A.reload_json_archive(spark, base).collect()}
    kept |= {(r.file_name, r.line_no) for r in A.reload_csv_archive(spark, base).collect()}
    files = _lines(base)
    json_lines = {(f, n) for f, ls in files.items() if f.endswith(".json") for n, _ in ls}
    out = {(r.file_name, r.line_no) for r in q}
    assert not (out & kept)
    assert json_lines <= out | kept
    reasons = collections.Counter(r.reason for r in q)
    assert reasons["wrong_field_count"] == 3 and reasons["not_a_json_object"] > 0
