"""Mine hard negatives: rows of other labels that are nearly as close to an anchor as its positives.

Rows are dealt to blocks, and anchors to groups that meet every block once.  A
block lists its rows in the order of each dimension.  An anchor reads all
lists together from the end its own sign points to, scores each row it meets
in full, and stops by Fagin's threshold rule: once the best score a row not
yet met could have lies strictly below the k-th score of every window it
searches.  The blocks' best rows are then merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordline.session import work_path

POSITIVES = 5
NEGATIVES = 3
#: Scores of negatives in percent of the positive's.
WINDOW = (50, 95)
#: Steps to which a component of 1 is rounded, so that scores are whole numbers.
SCALE = 256
#: Rows with a larger component take no part, so that scores stay within 64 bits.
LARGEST = 65_536.0
BLOCK_ROWS = 16_384
GROUP_ANCHORS = 8_192
MOST_TASKS = 20_000
#: Rows read from each list before the first look at the threshold; doubled each time.
FIRST_DEPTH = 32

FOUND = "anchor long, place int, id long, score long"


@dataclass
class Best:
    """The ``k`` best rows with a score from ``low`` to ``high``; ties go to the smaller id."""

    k: int
    low: float = -math.inf
    high: float = math.inf

    def __post_init__(self) -> None:
        self.scores, self.ids = np.empty(0, np.int64), np.empty(0, np.int64)

    def floor(self) -> float:
        """The score below which no further row can enter."""
        return self.scores[-1] if len(self.scores) == self.k else self.low

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = (scores >= self.floor()) & (scores <= self.high)
        scores, ids = np.append(self.scores, scores[fits]), np.append(self.ids, ids[fits])
        first = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[first], ids[first]


def _exact_type(largest: float, size: int) -> type:
    """The fastest number type that holds inner products of ``size`` whole components up to ``largest`` exactly."""
    bound = largest * largest * max(size, 1)
    return np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else np.int64


class Block:
    """Rows with one sorted list per dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, largest: int = 0) -> None:
        """``largest`` is the greatest component, in size, of the anchors to come."""
        self.ids, self.labels = ids, labels
        self.type = _exact_type(float(max(np.abs(vectors).max(initial=0), largest)), vectors.shape[1])
        self.vectors = np.ascontiguousarray(vectors, self.type)
        self.rising = np.argsort(vectors, axis=0, kind="stable").astype(np.int32)
        self.falling = self.rising[::-1]

    def search(self, anchor: np.ndarray, eligible: np.ndarray, windows: list[Best]) -> int:
        """Fill ``windows`` with the best ``eligible`` rows; return how many rows were scored."""
        anchor = anchor.astype(self.type)
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        unmet, depth, step = np.ones(len(self.ids), bool), 0, FIRST_DEPTH
        if not len(up) + len(down):
            step = len(self.ids)  # every score is 0
        while depth < len(self.ids):
            end = min(depth + step, len(self.ids))
            new = np.zeros(len(self.ids), bool)
            new[self.falling[depth:end, up]] = True
            new[self.rising[depth:end, down]] = True
            if end == len(self.ids):
                new[:] = True
            new &= unmet
            unmet &= ~new
            rows = np.flatnonzero(new & eligible)
            scores = (self.vectors.take(rows, axis=0) @ anchor).astype(np.int64)
            for window in windows:
                window.add(scores, self.ids[rows])
            depth, step = end, 2 * step
            best = self.vectors[self.falling[end - 1, up], up] @ anchor[up] + self.vectors[self.rising[end - 1, down], down] @ anchor[down]
            if not unmet.any() or all(best < window.floor() for window in windows):
                break
        return int(len(unmet) - unmet.sum())


def _windows(anchor, negatives: int, window: tuple[int, int]) -> list[Best]:
    """The scores to search per positive of an anchor, in whole numbers."""
    low, high = window
    return [Best(negatives, -(-low * p["score"] // 100), high * p["score"] // 100) for p in anchor.positives]


def _search(rows: DataFrame, anchors: DataFrame, blocks: int, groups: int, same_label: bool, windows_of) -> DataFrame:
    """Best rows per anchor and window (``place``) within each block."""

    def run(own: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(own) and len(queries):
            own = own.sort_values("id")
            for size, part in own.groupby(own["vector"].map(len)):
                asking = queries[queries["vector"].map(len) == size]
                if len(asking):
                    largest = int(np.abs(np.stack(asking["vector"])).max(initial=0))
                    vectors = np.stack(part["vector"]).astype(np.int64)
                    found += _found(Block(part["id"].to_numpy(), part["label"].to_numpy(), vectors, largest), asking)
        return pd.DataFrame(found, columns=["anchor", "place", "id", "score"])

    def _found(block: Block, queries: pd.DataFrame) -> Iterator[tuple[int, int, int, int]]:
        for anchor in queries.itertuples():
            windows = windows_of(anchor)
            eligible = (block.labels == anchor.label) == same_label
            block.search(anchor.vector, eligible & (block.ids != anchor.id), windows)
            for place, window in enumerate(windows):
                yield from ((anchor.id, place, i, s) for i, s in zip(window.ids.tolist(), window.scores.tolist()))

    keys, tasks = ("block", "group"), min(blocks * groups, MOST_TASKS)
    met = rows.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    asked = anchors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    # a set number of partitions, since blocks are few bytes but much work
    met, asked = met.repartition(tasks, *keys), asked.repartition(tasks, *keys)
    return met.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(run, FOUND)


def _first(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows over all blocks, with their ``rank``."""
    order = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _dealt(rows: DataFrame, name: str, size: int) -> tuple[DataFrame, int]:
    """Rows dealt to parts of about ``size`` rows by a hash of their id, and the number of parts."""
    parts = max(1, math.ceil(rows.count() / size))
    return rows.withColumn(name, F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")), parts


def mine(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    window: tuple[int, int] = WINDOW,
    block_rows: int = BLOCK_ROWS,
    group_anchors: int = GROUP_ANCHORS,
) -> DataFrame:
    """The closest rows of other labels for each anchor and each of its ``positives`` closest rows of its own label.

    Reads ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` tells anchors
    by these.  A score is the inner product of components in steps of
    1 / ``SCALE``, rounded down; of equal scores the smaller id comes first.
    Negatives score from ``window[0]`` to ``window[1]`` percent of the positive.

    Rows with a null in any of the columns, or a component that is null, not
    finite or beyond ``LARGEST``, take no part.  Of rows that share an id, the
    one with the greatest label and vector does.  Vectors of different length
    are never compared.  Returns ``anchor_id``, ``positive_id``, ``rank`` from
    1, ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    spark = vectors.sparkSession
    folder = work_path(spark, "hard_negatives", unique=True)
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) <= LARGEST))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    (
        vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound)
        .select(F.col("vec_id").cast("long").alias("id"), F.struct("label", steps.alias("vector"), is_anchor.alias("asks")).alias("row"))
        .groupBy("id")
        .agg(F.max("row").alias("row"))
        .select("id", "row.*")
        .write.parquet(f"{folder}/rows")
    )
    anchors, groups = _dealt(spark.read.parquet(f"{folder}/rows").filter("asks").drop("asks"), "group", group_anchors)
    rows, blocks = _dealt(spark.read.parquet(f"{folder}/rows").drop("asks"), "block", block_rows)

    near = _first(_search(rows, anchors, blocks, groups, True, lambda _: [Best(positives)]), positives)
    near.groupBy(F.col("anchor").alias("id")).agg(
        F.array_sort(F.collect_list(F.struct("rank", F.col("id").alias("positive"), "score"))).alias("positives")
    ).write.parquet(f"{folder}/positives")
    found = spark.read.parquet(f"{folder}/positives")
    asked = anchors.join(found, "id")
    far = _first(_search(rows, asked, blocks, groups, False, lambda anchor: _windows(anchor, negatives, window)), negatives)
    positive = F.col("positives")[F.col("place")]
    return far.join(found.withColumnRenamed("id", "anchor"), "anchor").select(
        F.col("anchor").alias("anchor_id"),
        positive["positive"].alias("positive_id"),
        "rank",
        F.col("id").alias("negative_id"),
        positive["score"].alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
