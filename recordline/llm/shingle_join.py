"""Link documents whose word-shingle sets are similar (Jaccard), and group the links.

Two similar sets must share a shingle among the first few of each under any
order of all shingles that is the same for every document.  The first order
puts frequent shingles last, so documents meet only on rare ones.  Within the
documents that meet on a shingle, each is first compared with the one that has
the shingle earliest; what these comparisons join needs no further pairs, so a
large group of near copies costs one comparison per member and shingle, not
one per pair.  Members still apart are compared pairwise.  Before whole sets
are compared, a pair must also meet under the other orders.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordline.llm.components import connected_components
from recordline.llm.word_hashes import SPACED, hash_shingles, hash_words, mix, slices
from recordline.session import work_path

WIDTH = 5
SIMILARITY = 75  # percent
#: Shingles whose frequency the first order knows; less frequent ones stand in hash order before them.
FREQUENT = 1 << 20
ORDERS = 3
#: Pairs of ids sent to every task to pick texts; more are joined by a shuffle.
BROADCAST_PAIRS = 1_000_000

COUNTED = "doc_id long, n_shingles long, shingle long, documents long"
POSTED = "shingle long, part int, doc_id long, size int, place int"
#: Documents that first meet on one shingle in one task.
TOGETHER = 200_000


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    for _, some in slices(texts):
        yield from hash_shingles(*hash_words(some, SPACED), width)


def prefix_length(size: int, percent: int) -> int:
    """How many shingles of a set, in any common order, must include one of every similar set."""
    return size - -(-percent * size // 100) + 1


def enough(own: str, other: str, percent: int) -> Column:
    """Whether two sets that first meet at these places can still be similar."""
    needed = F.ceil((F.col(f"{own}.size") + F.col(f"{other}.size")) * (percent / (100 + percent)) - 1e-6)
    left = F.least(*(F.col(f"{side}.size") - F.col(f"{side}.place") for side in (own, other)))
    return left >= needed


def _rows(schema: str, *columns: np.ndarray) -> pa.RecordBatch:
    names = [part.split()[0] for part in schema.split(", ")]
    kinds = [{"long": np.int64, "int": np.int32}[part.split()[1]] for part in schema.split(", ")]
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c.astype(k)) for c, k in zip(columns, kinds, strict=True)], names=names
    )


def whole_hash(shingles: np.ndarray) -> int:
    """One hash for a whole set."""
    return int(mix(np.array([shingles.sum(dtype=np.uint64) ^ np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def _count(width: int):
    """Set sizes, and the shingles that more than one document of the task has.

    A shingle of n documents is missed at most once per task, so counts fall
    short by no more than the number of tasks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        met: set[int] = set()

        def frequent() -> pa.RecordBatch:
            shingles, counts = np.unique(np.concatenate(held), return_counts=True)
            often = counts > 1
            none = pa.nulls(int(often.sum()), pa.int64())
            return _rows(COUNTED, none, none, shingles[often].view(np.int64), counts[often])

        for batch in batches:
            sizes = []
            for shingles in shingle_sets(batch.column(1), width):
                sizes.append(len(shingles))
                if (whole := whole_hash(shingles)) not in met:
                    met.add(whole)
                    held.append(shingles)
            none = pa.nulls(len(sizes), pa.int64())
            yield _rows(COUNTED, batch.column(0), np.array(sizes, np.int64), none, none)
            if sum(map(len, held)) > 4_000_000:
                yield frequent()
                held = []
        if held:
            yield frequent()

    return run


class Orders:
    """Places of shingles under several orders of all shingles, frequent ones always last."""

    def __init__(self, shingles: np.ndarray, counts: np.ndarray) -> None:
        order = np.argsort(shingles)
        self.shingles, self.counts = shingles[order], counts[order]

    def frequency(self, shingles: np.ndarray) -> np.ndarray:
        if not len(self.shingles):
            return np.zeros(len(shingles), np.int64)
        at = np.minimum(np.searchsorted(self.shingles, shingles), len(self.shingles) - 1)
        return np.where(self.shingles[at] == shingles, self.counts[at], 0)

    def sort(self, shingles: np.ndarray, number: int = 0) -> np.ndarray:
        return shingles[np.lexsort((mix(shingles ^ np.uint64(number)), self.frequency(shingles)))]


def _post(width: int, percent: int, orders):
    """The leading shingles of each set, and its hash as one more shingle.

    A set met before in the task posts only a hash that the task's copies
    share.  A shingle of very many documents is dealt to several ``part``s from 1;
    other shingles have part 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() + 1
        met: set[int] = set()
        for batch in batches:
            parts = []
            for doc_id, shingles in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1), width), strict=True):
                size = len(shingles)
                if not size or doc_id is None:
                    continue
                whole = whole_hash(shingles)
                posted = np.array([whole ^ task], np.int64)
                if whole not in met:
                    met.add(whole)
                    leading = orders.value.sort(shingles)[: prefix_length(size, percent)]
                    posted = np.concatenate([posted, [whole], leading.view(np.int64)])
                places = np.maximum(np.arange(len(posted)) - 2, 0)
                deal = orders.value.frequency(posted.view(np.uint64)) // TOGETHER
                part = np.where(deal > 0, 1 + doc_id % (deal + 1), 0)
                parts.append((posted, part, np.full(len(posted), doc_id), np.full(len(posted), size), places))
                if len(parts) == 1000:
                    yield _posted(parts)
                    parts = []
            if parts:
                yield _posted(parts)

    return run


def _posted(parts: list[tuple]) -> pa.RecordBatch:
    return _rows(POSTED, *(np.concatenate(column) for column in zip(*parts, strict=True)))


def similar(a: np.ndarray, b: np.ndarray, orders: Orders, percent: int) -> bool:
    """Whether two shingle sets meet under every order and are similar as whole sets."""
    for number in range(1, ORDERS):
        leading = [orders.sort(s, number)[: prefix_length(len(s), percent)] for s in (a, b)]
        if not len(np.intersect1d(*leading, assume_unique=True)):
            return False
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def _verify(width: int, percent: int, orders):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                pairs = zip(shingle_sets(rows.column(2), width), shingle_sets(rows.column(3), width), strict=True)
                yield rows.select([0, 1]).filter(pa.array([similar(a, b, orders.value, percent) for a, b in pairs], pa.bool_()))

    return run


def _least_count(repeated: DataFrame) -> int:
    """The count from which on at most ``FREQUENT`` shingles are left."""
    shingles, least = 0, 1 << 62
    for documents, n in repeated.groupBy("documents").count().orderBy(F.desc("documents")).toLocalIterator():
        shingles += n
        if shingles > FREQUENT:
            break
        least = documents
    return least


def similar_groups(docs: DataFrame, percent: int = SIMILARITY, width: int = WIDTH) -> DataFrame:
    """The group of each document under links of at least ``percent`` Jaccard similarity.

    Reads ``doc_id`` and ``text``.  Words are split at white space, A-Z in
    lower case.  A document's set is its distinct runs of ``width`` words; one
    with fewer words has one run.  Null or empty texts have none and link with
    nothing, nor does a row without an id.  Rows that share an id count as one
    document with any of their texts.  Returns ``doc_id``, ``n_shingles``
    and ``component_id``, the smallest id reachable by links.
    """
    spark = docs.sparkSession
    folder = work_path(spark, "shingle_join", unique=True)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    counted = written(texts.mapInArrow(_count(width), COUNTED), "counted")
    repeated = counted.filter("shingle is not null").groupBy("shingle").agg(F.sum("documents").alias("documents"))
    repeated = written(repeated, "repeated")
    frequent = repeated.filter(F.col("documents") >= _least_count(repeated)).toArrow()
    orders = spark.sparkContext.broadcast(
        Orders(frequent["shingle"].to_numpy().view(np.uint64), frequent["documents"].to_numpy())
    )

    posted = texts.mapInArrow(_post(width, percent, orders), POSTED)
    meeting = Window.partitionBy("shingle", "part")
    by_place = meeting.orderBy("place", "doc_id")
    first = F.first(F.struct("doc_id", "size", "place")).over(by_place.rowsBetween(Window.unboundedPreceding, 0))
    number, following = F.row_number().over(by_place), [F.lead("doc_id", k).over(by_place).isNotNull() for k in (1, 2)]
    crowded = (number + sum(f.cast("int") for f in following) >= 3) | (F.col("part") > 0)
    met = written(
        posted.withColumns({"first": first, "crowded": crowded}).filter("first.doc_id != doc_id or crowded"), "met"
    )

    def links(pairs: DataFrame, name: str) -> DataFrame:
        pairs = written(pairs, f"{name}_pairs")
        ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
        if pairs.count() <= BROADCAST_PAIRS:  # then texts are shuffled for the second join only
            ids, pairs = F.broadcast(ids), F.broadcast(pairs)
        compared = written(texts.join(ids, "doc_id", "left_semi"), f"{name}_texts")
        whole = (
            pairs.join(compared.toDF("a", "text_a"), "a")
            .join(compared.toDF("b", "text_b"), "b")
            .select("a", "b", "text_a", "text_b")
        )
        return written(whole.mapInArrow(_verify(width, percent, orders), "a long, b long"), name)

    def pair(one: str, other: str) -> list[Column]:
        return [F.least(one, other).alias("a"), F.greatest(one, other).alias("b")]

    own = F.struct("doc_id", "size", "place").alias("own")
    starred = met.filter("first.doc_id != doc_id").select("first", own).filter(enough("own", "first", percent))
    near = links(starred.select(*pair("own.doc_id", "first.doc_id")).distinct(), "near")
    joined = written(connected_components(near, f"{folder}/near_groups"), "joined")

    # groups of two are settled by their one comparison
    grouped = met.filter("crowded").drop("first", "crowded").join(joined.toDF("doc_id", "group"), "doc_id", "left").withColumn(
        "group", F.coalesce("group", "doc_id")
    )
    main = grouped.groupBy("shingle").agg(
        F.min("group").alias("low"),
        F.max("group").alias("high"),
        F.min_by("group", F.struct("place", "doc_id")).alias("main"),
    )
    apart = written(grouped.join(main.filter("low != high").select("shingle", "main"), "shingle"), "apart")
    sides = F.struct("doc_id", "size", "place", "group")
    left = apart.filter("group != main").select("shingle", sides.alias("own"))
    right = apart.select("shingle", sides.alias("other"))
    rest = left.join(right, "shingle").filter((F.col("own.group") != F.col("other.group")) & enough("own", "other", percent))
    pairs = rest.select(*pair("own.doc_id", "other.doc_id")).distinct()
    far = links(pairs.join(starred.select(*pair("own.doc_id", "first.doc_id")).distinct(), ["a", "b"], "left_anti"), "far")

    groups = connected_components(near.union(far), f"{folder}/groups").toDF("doc_id", "component_id")
    return (
        counted.filter("n_shingles is not null")
        .select("doc_id", "n_shingles")
        .join(groups, "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )
