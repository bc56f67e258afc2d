"""Hard negatives against scoring every pair; all vectors are made up."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from recordline.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<float>, label int, id int, block string, anchor string, score int"


def by_definition(rows, every, positives, negatives):
    def usable(row):
        return None not in (row[0], row[1], row[2]) and all(x is not None and math.isfinite(x) for x in row[1])

    found = []
    vectors = {i: (np.floor(np.float32(v).astype(float) * 256).astype(int), label) for i, v, label in filter(usable, rows)}
    for anchor, (own, label) in vectors.items():
        if anchor % every:
            continue
        scored = [(-int(v @ own), i, other) for i, (v, other) in vectors.items() if i != anchor and len(v) == len(own)]
        for p, positive, _ in sorted(x for x in scored if x[2] == label)[:positives]:
            far = sorted(x for x in scored if x[2] != label and 50 * -p <= 100 * -x[0] <= 95 * -p)[:negatives]
            found += [(anchor, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(far, 1)]
    return sorted(found)


@pytest.mark.parametrize("block_rows, group_anchors", [(10_000, 10_000), (40, 9)])
def test_negatives_equal_those_of_all_pairs(spark, block_rows, group_anchors):
    rng = random.Random(5)
    centres = [[rng.gauss(0, 0.4) for _ in range(6)] for _ in range(4)]
    rows = [(i, [rng.gauss(c, 0.2) for c in centres[i % 4]], rng.choice([i % 4, 5])) for i in range(300)]
    rows += [(i, [0.5, 0.25, 0.0, 0.0, 0.0, 0.0], i % 2) for i in range(300, 360)]  # copies under two labels
    rows += [(400, [0.0] * 6, 1), (401, [0.0] * 6, 1), (405, None, 1), (410, [1.0] * 6, None), (415, [0.1, None], 1)]
    rows += [(420, [math.nan] * 6, 1), (425, [math.inf] * 6, 1), (430, [0.5, 0.5], 1), (431, [0.5, 0.5], 1), (432, [0.5, 0.4], 2)]
    rows += [(None, [1.0] * 6, 1), (435, [], 1), (440, [0.1] * 6, 99)]
    vectors = spark.createDataFrame([(*r, 1, "x", "y", 2) for r in rows + rows[:50]], SCHEMA)
    got = H.mine(vectors, F.col("vec_id") % 5 == 0, block_rows=block_rows, group_anchors=group_anchors).collect()
    assert sorted(map(tuple, got)) == by_definition(rows, 5, 5, 3)
    assert len(got) > 300


def test_search_stops_before_it_has_scored_every_row():
    rng = np.random.default_rng(1)
    vectors = np.concatenate([rng.integers(-20, 20, (5000, 4)), rng.integers(200, 256, (50, 4))])
    block = H.Block(np.arange(5050), np.zeros(5050), vectors)
    best = H.Best(3)
    assert block.search(np.array([100, 90, 80, 70]), np.ones(5050, bool), [best]) < 1000
    scores = vectors @ [100, 90, 80, 70]
    assert best.ids.tolist() == np.lexsort((np.arange(5050), -scores))[:3].tolist()


def test_scores_are_exact_whatever_their_size():
    rng = np.random.default_rng(2)
    for size in (100, 10**5, 2**24):
        vectors = rng.integers(-size, size, (300, 8))
        best = H.Best(4)
        H.Block(np.arange(300), np.zeros(300), vectors, size).search(vectors[7], np.arange(300) != 7, [best])
        scores = vectors @ vectors[7]
        scores[7] = np.iinfo(np.int64).min
        assert best.scores.tolist() == sorted(scores.tolist(), reverse=True)[:4]


def test_no_vectors_give_no_negatives(spark):
    assert H.mine(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 5 == 0).count() == 0
