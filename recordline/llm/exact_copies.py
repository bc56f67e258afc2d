"""Exact de-duplication by a recursive (grace) hash partitioning of complete texts.

Every task first folds the copies it meets itself, so a text that makes up a
third of the corpus crosses the network once per task.  The remaining texts
are partitioned by digits of their SHA-256 and each partition fills an
open-addressing table that compares complete contents.  A partition whose
distinct texts outgrow ``table_bytes`` sets its largest sub-buckets aside in
spill files (Parquet, in the shared work folder); the next level partitions
those by further digits, until every bucket fits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordline.session import work_path

#: Bytes of distinct text one task keeps in its table.
TABLE_BYTES = 64 << 20

DIGITS = 8  # hexadecimal digits of the digest that one level partitions by
LEVELS = 64 // DIGITS
FOLDED = "digest string, text string, copies long, keep_id long, open boolean"
ARROW = pa.schema(
    [("digest", pa.string()), ("text", pa.string()), ("copies", pa.int64()), ("keep_id", pa.int64()), ("open", pa.bool_())]
)


class ContentTable:
    """Open-addressing hash table from complete texts to (copies, largest id)."""

    def __init__(self) -> None:
        self.slots = [-1] * 1024
        self.entries: list[list] = []
        self.bytes = 0

    def _slot(self, digest: str, text: str) -> int:
        mask = len(self.slots) - 1
        at = int(digest[-15:], 16) & mask
        while (held := self.slots[at]) >= 0:
            if self.entries[held][1] == text:
                break
            at = (at + 1) & mask
        return at

    def add(self, digest: str, text: str, copies: int, keep_id: int | None) -> None:
        at = self._slot(digest, text)
        if (held := self.slots[at]) >= 0:
            entry = self.entries[held]
            entry[2] += copies
            if entry[3] is None or (keep_id is not None and keep_id > entry[3]):
                entry[3] = keep_id
            return
        self.slots[at] = len(self.entries)
        self.entries.append([digest, text, copies, keep_id])
        self.bytes += len(text)
        if 2 * len(self.entries) > len(self.slots):
            self._rebuild(2 * len(self.slots))

    def _rebuild(self, size: int) -> None:
        entries, self.slots = self.entries, [-1] * size
        self.entries = []
        for entry in entries:
            self.slots[self._slot(entry[0], entry[1])] = len(self.entries)
            self.entries.append(entry)

    def take_bucket(self, digit: int) -> tuple[str, list[list]]:
        """Remove and return the sub-bucket (by one digit) that holds the most text."""
        held: dict[str, int] = {}
        for entry in self.entries:
            held[entry[0][digit]] = held.get(entry[0][digit], 0) + len(entry[1])
        largest = max(held, key=held.get)
        taken = [e for e in self.entries if e[0][digit] == largest]
        self.entries = [e for e in self.entries if e[0][digit] != largest]
        self.bytes -= held[largest]
        self._rebuild(len(self.slots))
        return largest, taken


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns))


def _batches(entries: Iterable[list], is_open: bool, with_text: bool) -> Iterator[pa.RecordBatch]:
    """Arrow batches of at most 1,000 entries."""
    entries = list(entries)
    for at in range(0, len(entries), 1000):
        part = entries[at : at + 1000]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([e[0] for e in part], pa.string()),
                pa.array([e[1] if with_text else None for e in part], pa.string()),
                pa.array([e[2] for e in part], pa.int64()),
                pa.array([e[3] for e in part], pa.int64()),
                pa.array([is_open] * len(part), pa.bool_()),
            ],
            schema=ARROW,
        )


def _fold(table_bytes: int):
    """Collapse copies within a task; a full table is emitted and begun anew."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ContentTable()
        for batch in batches:
            for digest, text, doc_id in _rows(batch):
                table.add(digest, text, 1, doc_id)
                if table.bytes > table_bytes:
                    yield from _batches(table.entries, True, True)
                    table = ContentTable()
        yield from _batches(table.entries, True, True)

    return run


def _resolve(table_bytes: int, level: int):
    """Count copies per text; sub-buckets that do not fit leave ``open`` for the next level."""
    digit = (level + 1) * DIGITS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, aside = ContentTable(), set()
        for batch in batches:
            passed = []
            for digest, text, copies, keep_id, _ in _rows(batch):
                if aside and digest[digit] in aside:
                    passed.append([digest, text, copies, keep_id])
                    continue
                table.add(digest, text, copies, keep_id)
                if table.bytes > table_bytes and digit < 64:
                    bucket, taken = table.take_bucket(digit)
                    aside.add(bucket)
                    passed += taken
            yield from _batches(passed, True, True)
        yield from _batches(table.entries, False, False)

    return run


def find_copies(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Each document's group of identical texts and the row that stays.

    Reads ``doc_id`` and ``text``; other columns are ignored.  A null text
    counts as empty.  Returns one row per input row: ``doc_id``, ``keep_id``
    (the largest id among equal texts), ``group_size`` (rows, repeated rows
    included), ``kept`` and ``text_sha256``.  A row without an id is kept only
    if its whole group has none.  No input rows give no rows.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    digests = texts.select(F.sha2("text", 256).alias("digest"), "text", F.col("doc_id").cast("long").alias("doc_id"))
    waiting = digests.mapInArrow(_fold(table_bytes), FOLDED)
    folder = work_path(spark, "exact_copies", unique=True)
    for level in range(LEVELS):
        bucket = F.substring("digest", level * DIGITS + 1, DIGITS)
        spill = f"{folder}/level={level}"
        waiting.repartition(bucket).mapInArrow(_resolve(table_bytes, level), FOLDED).write.parquet(spill)
        waiting = spark.read.schema(FOLDED).parquet(spill).filter("open")
        if waiting.isEmpty():
            break
    groups = (
        spark.read.schema(FOLDED + ", level int")
        .parquet(folder)
        .filter("not open and copies > 1")
        .select(F.col("digest").alias("text_sha256"), "keep_id", F.col("copies").alias("group_size"))
    )
    members = digests.select("doc_id", F.col("digest").alias("text_sha256"))
    return members.join(groups, "text_sha256", "left").select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.when(F.col("group_size").isNull(), True)
        .otherwise(F.col("doc_id").eqNullSafe(F.col("keep_id")))
        .alias("kept"),
        "text_sha256",
    )
