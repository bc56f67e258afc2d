"""Deal documents to shards of near-equal bytes without separating equal texts.

Equal texts form an atomic group.  Groups stand in the order of a 64-bit hash
of their text, and the shards are contiguous runs of that order whose largest
run is as small as possible: a binary search over the capacity, each candidate
checked greedily.  The search runs on sums over hash ranges; a range in which
a cut falls is summed again in finer ranges until every cut lies between two
groups, so the driver sees a few thousand sums at any corpus size.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordline.session import work_path

SHARDS = 40
OVERHEAD = 16  # bytes a row costs besides its text
FIRST_BITS, MORE_BITS = 12, 8
#: Rows numbered by one window task.
NUMBERED_TOGETHER = 200_000


@dataclass(frozen=True)
class HashRange:
    """Bytes of the groups whose hashes, shifted right by ``shift``, are equal."""

    lowest: int
    highest: int
    size: int
    shift: int

    @property
    def atomic(self) -> bool:
        return self.lowest == self.highest


def greedy_cuts(ends: list[int], ranges: list[HashRange], capacity: int) -> tuple[list[int], set[int]]:
    """Where shards of ``capacity`` end, and the ranges in which a cut falls."""
    cuts, inside, at = [], set(), 0
    while ends and at + capacity < ends[-1]:
        k = bisect_right(ends, at + capacity)
        if ranges[k].atomic:
            at = ends[k - 1] if k else 0
        else:
            inside.add(k)
            at += capacity
        cuts.append(k)
    return cuts, inside


def smallest_capacity(ranges: list[HashRange], shards: int) -> tuple[list[int], set[int]]:
    """The cuts at the smallest feasible capacity, and every range the search cut into."""
    ends = list(accumulate(r.size for r in ranges))
    if not ends:
        return [], set()
    low = max(-(-ends[-1] // shards), max((r.size for r in ranges if r.atomic), default=0))
    high, inside = max(low, ends[-1]), set()
    while low < high:
        middle = (low + high) // 2
        cuts, cut_into = greedy_cuts(ends, ranges, middle)
        inside |= cut_into
        low, high = (low, middle) if len(cuts) < shards else (middle + 1, high)
    cuts, cut_into = greedy_cuts(ends, ranges, low)
    return cuts, inside | cut_into


def _sums(rows: DataFrame, shift: int) -> list[HashRange]:
    found = rows.groupBy(F.shiftright("key", shift)).agg(F.min("key"), F.max("key"), F.sum("size")).collect()
    return [HashRange(low, high, size, shift) for _, low, high, size in found]


def shard_starts(rows: DataFrame, shards: int) -> list[int]:
    """First hash of every shard but the first; ``rows`` has ``key`` and ``size``."""
    ranges = sorted(_sums(rows, 64 - FIRST_BITS), key=lambda r: r.lowest)
    while True:
        cuts, inside = smallest_capacity(ranges, shards)
        if not inside:
            return [ranges[k].lowest for k in cuts]
        finer = [r for k, r in enumerate(ranges) if k not in inside]
        for shift in {ranges[k].shift for k in inside}:
            wanted = [ranges[k].lowest >> shift for k in inside if ranges[k].shift == shift]
            within = rows.filter(F.shiftright("key", shift).isin(wanted))
            finer += _sums(within, max(0, shift - MORE_BITS))
        ranges = sorted(finer, key=lambda r: r.lowest)


def oversized_groups(rows: DataFrame, shards: int) -> list[int]:
    """Hashes of groups above an even share of what the other shards hold: at most ``shards`` - 1."""
    largest = rows.groupBy("key").agg(F.sum("size").alias("size")).orderBy(F.desc("size"), "key").limit(shards - 1)
    rest, alone = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0], []
    for key, size in largest.collect():
        if size * (shards - len(alone)) <= rest:
            break
        alone.append(key)
        rest -= size
    return alone


def number_rows(rows: DataFrame, group: str, row_id: str, count: int) -> DataFrame:
    """``slot``: a gapless number from 0 within each ``group``, without one task per group."""
    pieces = rows.withColumn("piece", F.pmod(F.xxhash64(row_id), F.lit(count // NUMBERED_TOGETHER + 1)))
    earlier = Window.partitionBy(group).orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        pieces.groupBy(group, "piece")
        .count()
        .select(group, "piece", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first_slot"))
    )
    within = F.row_number().over(Window.partitionBy(group, "piece").orderBy(row_id))
    return (
        pieces.withColumn("within", within)
        .join(starts, [group, "piece"])
        .withColumn("slot", (F.col("first_slot") + F.col("within") - 1).cast("long"))
        .drop("piece", "within", "first_slot")
    )


def _shard(alone: list[int], starts: list[int]) -> Column:
    """Oversized groups take the first shards; the other hashes fall between ``starts``."""
    shard = F.lit(len(alone))
    for start in starts:
        shard = shard + (F.col("key") >= start).cast("int")
    for number, key in enumerate(alone):
        shard = F.when(F.col("key") == key, number).otherwise(shard)
    return shard.cast("int")


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Every document's shard, with shard sizes as near to equal as equal texts allow.

    Reads ``doc_id`` and ``text``.  A null text has no bytes besides the row's
    overhead and is grouped with the empty text.  Returns ``doc_id``, ``size``, ``text_crc32``,
    ``law`` (always ``bytes``), ``shard`` from 0, ``slot`` (gapless within the
    shard) and ``grown_shard`` (null: this law moves rows when a shard is
    added).  Repeated rows each get a slot; no rows give no rows.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    folder = work_path(spark, "shards", unique=True)
    docs.select(
        "doc_id",
        (F.octet_length(text) + OVERHEAD).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("key"),
    ).write.parquet(folder)
    rows = spark.read.parquet(folder)
    alone = oversized_groups(rows, shards)
    others = rows.filter(~F.col("key").isin(alone)) if alone else rows
    starts = shard_starts(others.select("key", "size"), shards - len(alone))
    placed = rows.withColumn("shard", _shard(alone, starts))
    return number_rows(placed, "shard", "doc_id", rows.count()).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
