"""The dataset manifest against a plain recursive one; all rows are made up."""

import hashlib

import pytest
from pyspark.sql import functions as F

from recordline.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, at int, tree string, root string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row):
    doc_id, text, lang, source, n_chars = row
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return digest("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def climb(nodes, arity):
    """Root of a list of digests, and each one's siblings from the bottom up."""
    if len(nodes) == 1:
        return nodes[0], [""]
    runs = [nodes[k : k + arity] for k in range(0, len(nodes), arity)]
    root, above = climb([digest("".join(run)) for run in runs], arity)
    return root, ["".join(run[:k] + run[k + 1 :]) + up for run, up in zip(runs, above) for k in range(len(run))]


@pytest.mark.parametrize("arity", [2, 3, 8])
def test_manifest_equals_a_recursive_one(spark, arity):
    sizes = {None: 9, "": 1, "de": 70, "en": 65, "é": 8, "z": 2}
    rows, number = [], 0
    for lang, size in sizes.items():
        for _ in range(size):
            number += 1
            rows.append((number * 7 % 997, None if number % 9 == 0 else "Ünï A" * (number % 5), lang, None if number % 4 else "s", number))
    rows += [(5, "same", "z", "s", 1)] * 3 + [(None, "no id", "z", None, None)]
    subroots, proofs = {}, {}
    for lang in sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode())):
        own = sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))
        subroots[lang], found = climb([leaf_of(r) for r in own], arity)
        for row, proof in zip(own, found):
            proofs.setdefault(row, []).append(proof)
    root, above = climb(list(subroots.values()), arity)
    above = dict(zip(subroots, above))

    docs = spark.createDataFrame([(*r, 1, "x", "y") for r in rows], SCHEMA).repartition(5)
    lower = manifest.leaf_digest(text=F.lower("text"))
    built = manifest.build(docs.withColumn("now", lower), (*docs.columns[:5], "now"), arity)
    got = built.select(
        *docs.columns[:5],
        *(F.lower(F.hex(c)).alias(c) for c in ("leaf", "subroot", "root")),
        F.lower(F.hex(manifest.proof_digest(F.col("path")))).alias("proof"),
        (manifest.fold(F.col("leaf"), F.col("path")) == F.col("root")).alias("sound"),
        (manifest.fold(F.col("now"), F.col("path")) == F.col("root")).alias("unchanged"),
    ).collect()
    assert len(got) == len(rows)
    for r in got:
        row = tuple(r[:5])
        assert (r.leaf, r.subroot, r.root, r.sound) == (leaf_of(row), subroots[row[2]], root, True)
        assert r.proof in {digest(p + above[row[2]]) for p in proofs[row]}
        assert r.unchanged == ((row[1] or "") == (row[1] or "").lower())


def test_manifest_of_one_row_and_of_none(spark):
    docs = spark.createDataFrame([(1, None, None, None, None, 1, "x", "y")], SCHEMA)
    (row,) = manifest.build(docs, ("doc_id",)).collect()
    assert row.leaf == row.subroot == row.root == bytes.fromhex(digest("1:1----"))
    assert row.path == []
    assert manifest.build(docs.limit(0)).count() == 0
