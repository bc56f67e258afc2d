"""Toxicity, benchmark leaks and tool calls; all conversations and insults are made up."""

import json
import os
import random

import pyarrow as pa
from pyspark.sql import functions as F

from recordline.llm import decontamination, toxicity
from recordline.llm.queries import document_toxicity
from recordline.llm.tool_calls import dependency_steps, link_tool_calls


def test_segments_are_the_maximal_ones():
    def by_definition(scores, low, high):  # the best run, then the same on both of its sides
        best = max(((sum(scores[a:b]), a - b, -a) for a in range(low, high) for b in range(a + 1, high + 1)), default=(0, 0, 0))
        if best[0] <= 0:
            return []
        a, b = -best[2], -best[2] - best[1]
        return [*by_definition(scores, low, a), (a, b, best[0]), *by_definition(scores, b, high)]

    rng = random.Random(2)
    for _ in range(300):
        scores = [rng.choice([-7.25, -3.5, -1.125, 2.0625, 4.03125]) * (1 + k / 1024) for k in range(rng.randint(0, 14))]
        found = [(a, b) for a, b, _ in toxicity.maximal_segments(scores)]
        assert found == [(a, b) for a, b, _ in by_definition(scores, 0, len(scores))]


def test_held_out_documents_are_judged_well(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter("toxic is not null")
    judged = document_toxicity(spark, folder).filter("held_out").join(labels, "doc_id")
    right, found, toxic = judged.agg(
        F.avg((F.col("predicted") == F.col("toxic")).cast("int")), F.sum(F.col("predicted") * F.col("toxic")), F.sum("toxic")
    ).first()
    assert right > 0.95 and found > 0.8 * toxic


def test_few_toxic_labels_are_enough(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter("toxic is not null")
    few = labels.filter((F.col("toxic") == 0) | (F.pmod(F.xxhash64("doc_id"), F.lit(10)) == 0))
    scored = toxicity.score_documents(docs, toxicity.fit(docs, few)).filter(toxicity.held_out(F.col("doc_id")))
    flagged = (F.col("toxicity.score") >= toxicity.THRESHOLD).cast("int")
    shares = scored.join(labels, "doc_id").groupBy("toxic").agg(F.avg(flagged), F.avg((F.size("toxicity.passages") > 0).cast("int")))
    found = {toxic: shares for toxic, *shares in shares.collect()}
    assert found[1][0] > 0.6 and found[0][0] < 0.02, found
    assert found[1][1] > 0.6 and found[0][1] < 0.05, found


def test_toxicity_without_labels_or_texts(docs, spark):
    labels = spark.createDataFrame([(1, None), (2, 1)], "doc_id long, toxic int")
    rows = docs([(1, None), (2, ""), (2, "word"), (None, "word")])
    model = toxicity.fit(rows, labels.limit(0))
    scored = toxicity.score_documents(rows, model)
    assert scored.columns == [*rows.columns, "toxicity"]
    assert {r.toxicity.score for r in scored.collect()} == {0.0}
    assert toxicity.score_documents(docs({}), toxicity.fit(docs({}), labels)).count() == 0


def test_edited_items_are_found_and_clean_texts_are_not(docs, prose, spark):
    items = [(k, prose(k, 15 + 2 * k)) for k in range(20)] + [(50, None), (51, "too short")]
    texts = {100 + k: prose(900 + k, 40) for k in range(20)} | {1: None, 2: "", 3: "too short"}
    rng = random.Random(1)
    for k, text in items[:20]:
        words = text.split()
        words[rng.randrange(len(words))] = "changed"
        texts[200 + k] = f"{prose(k + 500, 30)} {' '.join(words).upper()}, {prose(k + 600, 30)}"
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for items_at_once in (1000, 7):
        found = decontamination.find_leaks(docs(texts), benchmark, items_at_once).collect()
        assert [tuple(r) for r in found if r.item_id == 51] == [(3, 51, 0, 0)]
        found = [r for r in found if r.item_id != 51]
        assert all(r.doc_id - 200 == r.item_id and r.edits == 1 for r in found)
        assert len(found) >= 18
    assert decontamination.find_leaks(docs({}), benchmark).count() == 0
    assert decontamination.find_leaks(docs(texts), benchmark.limit(0)).count() == 0


def test_most_items_are_found_at_the_most_edits(prose):
    rng = random.Random(11)
    items = [prose(k, rng.randint(20, 120)) for k in range(600)]
    bench = decontamination.index_items(list(range(600)), items)
    texts = []
    for k, item in enumerate(items):
        words, others = item.split(), iter(prose(k + 1000, 40).split())
        for _ in range(int(decontamination.MAX_EDITS * len(words))):
            at = rng.randrange(len(words))
            words[at : at + rng.randint(0, 1)] = [next(others)] if rng.random() < 0.8 else []
        texts.append(f"{prose(k + 2000, 50)} {' '.join(words)} {prose(k + 3000, 50)}")
    found = {(text, item) for text, item, *_ in decontamination.leaks(pa.array(texts), bench)}
    assert all(text == item for text, item in found)
    assert len(found) >= 0.9 * len(items)


def test_every_verbatim_copy_of_a_short_item_is_found(prose):
    items = [prose(k, 3 + k % 9) for k in range(450)]
    bench = decontamination.index_items(list(range(450)), items)
    texts = [f"{prose(k + 1000, k % 7)} {item.upper()}. {prose(k + 2000, k % 5)}" for k, item in enumerate(items)]
    split = [part for item in items for part in item.split(" ", 1)]  # no item goes on in the next text
    found = {(k, item): (place, edits) for k, item, place, edits in decontamination.leaks(pa.array(texts), bench)}
    assert {k: found.get((k, k)) for k in range(450)} == {k: (k % 7, 0) for k in range(450)}
    assert not [f for f in decontamination.leaks(pa.array(split), bench) if len(items[f[1]].split()) < 8]


def test_edit_distance_against_the_full_table():
    rng = random.Random(3)
    for _ in range(200):
        item, words = ([rng.randrange(4) for _ in range(rng.randint(1, 9))] for _ in range(2))
        row = [0] * (len(words) + 1)
        for number, word in enumerate(item, 1):
            new = [number]
            for k, other in enumerate(words, 1):
                new.append(min(row[k - 1] + (word != other), row[k] + 1, new[k - 1] + 1))
            row = new
        arrays = [pa.array(x).to_numpy() for x in (item, words)]
        assert decontamination.edits_within(*arrays)[0] == min(row)


SCHEMAS = {
    "add": {
        "properties": {"a": {"type": "integer"}, "b": {"type": "number"}, "mode": {"type": "string", "enum": ["x", "y"]}},
        "required": ["a"],
        "additionalProperties": False,
    }
}


def test_tool_calls_are_linked_ordered_and_checked(spark):
    calls = [
        (1, 5, "c", "add", '{"b": 1.50, "a": "$result:b"}'),
        (1, 1, "a", "add", '{ "mode":"z", "a": 1, "zz": {"y":1, "x":[2, null]} }'),
        (1, 3, "b", "add", '{"a": 2, "b": "$result:a"}'),
        (1, 4, "b", "add", '{"a": 3}'),
        (2, 1, "a", "other", "{}"),
        (2, 2, "p", "add", '{"a": "$result:q"}'),
        (2, 2, "q", "add", '{"a": "$result:p"}'),
        (2, 3, "n", "add", "not json"),
        (None, 3, "n", "add", None),
    ]
    results = [(1, 2, "a", "one"), (1, 9, "b", "two"), (2, 0, "a", None), (3, 1, "stray", "x"), (3, 1, None, "x")]
    got = {
        (r.conv_id, r.call_id): r
        for r in link_tool_calls(
            spark.createDataFrame(calls, "conv_id long, turn int, call_id string, tool string, arguments string"),
            spark.createDataFrame(results, "conv_id long, turn int, call_id string, content string"),
            SCHEMAS,
        ).collect()
    }
    assert {k: (r.step, r.status) for k, r in got.items()} == {
        (1, "a"): (0, "linked"),
        (1, "b"): (1, "linked"),
        (1, "c"): (2, "no result"),
        (2, "a"): (0, "result before call"),
        (2, "p"): (None, "cycle"),
        (2, "q"): (None, "cycle"),
        (2, "n"): (0, "no result"),
        (3, "stray"): (None, "no call"),
    }
    assert got[1, "a"].errors == ["mode: not an allowed value", "zz: unknown"]
    assert got[1, "b"].errors == ["b: not number"]
    assert got[2, "a"].errors == ["unknown tool"]
    assert got[2, "n"].errors == ["arguments are not a JSON object"]
    line = {"arguments": {"a": 1, "mode": "z", "zz": {"x": [2, None], "y": 1}}, "id": "a", "name": "add", "result": "one"}
    assert got[1, "a"].json == json.dumps(line, separators=(",", ":"))


def test_calls_are_ordered_in_few_rounds(spark, tmp_path):
    rng = random.Random(5)
    uses = {("chain", k): {k - 1} & set(range(300)) for k in range(300)}
    uses |= {("first too", k): {0, k - 1} if k else set() for k in range(100)}
    for graph in range(40):  # some have cycles, some use calls that don't exist
        size = rng.randint(1, 9)
        uses |= {(f"random{graph}", k): {rng.randint(-1, k + (rng.random() < 0.1)) for _ in range(rng.randint(0, 3))} for k in range(size)}
    steps = {}
    while ready := {c: s for c, s in uses.items() if c not in steps and all((c[0], k) in steps or (c[0], k) not in uses for k in s)}:
        steps |= {c: max((steps[c[0], k] + 1 for k in s if (c[0], k) in uses), default=0) for c, s in ready.items()}
    rows = [(conv, str(k), json.dumps([f"$result:{s}" for s in sources])) for (conv, k), sources in uses.items()]
    got = dependency_steps(spark.createDataFrame(rows, "conv_id string, call_id string, arguments string"), str(tmp_path))
    assert {(r.conv_id, int(r.call_id)): r.step for r in got.collect()} == {call: steps.get(call) for call in uses}
    assert len(list(tmp_path.glob("round=*"))) <= 14


def test_tool_calls_on_empty_tables_long_texts_and_clashing_columns(spark):
    calls = "conv_id long, turn int, call_id string, tool string, arguments string, step int, source string, weight int, json int"
    results = "conv_id long, turn int, call_id string, content string, result string, least int"
    no_calls, no_results = spark.createDataFrame([], calls), spark.createDataFrame([], results)
    assert link_tool_calls(no_calls, no_results, SCHEMAS).count() == 0
    long = "word " * 400_000
    one_call = spark.createDataFrame([(1, 1, "a", "add", json.dumps({"a": 1, "x": long}), 7, "s", 7, 7)], calls)
    one_result = spark.createDataFrame([(1, 2, "a", long, "r", 7)], results)
    assert [r.status for r in link_tool_calls(no_calls, one_result, SCHEMAS).collect()] == ["no call"]
    (row,) = link_tool_calls(one_call, one_result, SCHEMAS).collect()
    assert (row.step, row.status, json.loads(row.json)["result"]) == (0, "linked", long)
