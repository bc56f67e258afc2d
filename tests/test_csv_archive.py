"""CSV archives cut into records in parallel, against a parser that reads one character after the other."""

import glob
import random
from collections import defaultdict

from pyspark.sql import functions as F

from recordline.operators import archive as Arc
from recordline.plans import archives
from recordline.schema import FIELD_NAMES
from recordline.sources.tables import read_table


def _parse(lines):
    """(number of the record's first line, its values) for lines joined by line feeds."""
    records, number, values, value, state = [], 0, [], "", "start"
    text = "\n".join(lines)
    first, k = 0, 0
    while k <= len(text):
        c = text[k] if k < len(text) else None
        if state == "quoted" and c is not None:
            if c == '"' and text[k + 1 : k + 2] == '"':
                value, k = value + c, k + 1
            elif c == '"':
                state = "plain"
            else:
                value += c
        elif c == '"' and state == "start":
            state = "quoted"
        elif c is None or c == "\n":
            if state != "quoted" and text[k - 1 : k] == "\r":
                value = value[:-1]
            records.append((first, [*values, value]))
            values, value, state = [], "", "start"
            first = number + 1
        elif c == ",":
            values, value, state = [*values, value], "", "start"
        else:
            value, state = value + c, "plain"
        number += c == "\n"
        k += 1
    return records


def test_records_equal_a_sequential_parser(spark):
    rng = random.Random(8)
    pieces = ['"', '"', '""', ",", ",", "a", "é b", "\r", "'", "\\"]  # made-up lines with stray quotes
    files = {f"f{n}.csv": ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 7))) for _ in range(rng.randint(1, 25))] for n in range(400)}
    files["long.csv"] = ['x,"' + "y" * 50_000, '""' * 20_000, 'z",' + "w," * 20_000 + '"', "open to the end"]
    rows = [(f, 3 * n, line) for f, lines in files.items() for n, line in enumerate(lines)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string").repartition(4)
    want = {(f, 3 * n): values for f, own in files.items() for n, values in _parse(own)}
    for chunk in (1 << 20, 10):
        found = Arc.csv_records(lines, chunk).select("file_name", "line_no", Arc.csv_values(F.col("text")).alias("values"))
        assert {(r.file_name, r.line_no): r["values"] for r in found.collect()} == want


def test_a_cut_line_costs_only_its_own_record(spark):
    row = lambda n: f"{n},r,t,z,Ana,Paz,30,F,c,e,o,n,1.5,2,True,2026-01-01 00:00:00\r"
    # made up for the test: the second line is cut inside a quoted value, which the third closes
    rows = [row(1), '2,r,t,z,"An', 'a",Paz,30,F,c,e,o,n,1.5,2,True,x\r', '3,r,t,z,An"a,P', row(4), ",".join(FIELD_NAMES) + "\r"]
    lines = spark.createDataFrame([("a.csv", n, line) for n, line in enumerate(rows)], "file_name string, line_no long, line string")
    got = {r.line_no: r.nombre for r in Arc.reload_csv_archive(Arc.parsed_csv_archive(lines)).collect()}
    assert got == {0: "Ana", 1: "An\na", 4: "Ana"}
