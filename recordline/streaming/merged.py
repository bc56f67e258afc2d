"""A keyed table that grows by micro-batches: a base, and the batches merged into it since.

A batch only ever writes its own folder, so a crash loses nothing and running
the batch again after a restart leaves the table as it was.  Every so many
batches, everything so far is merged into a new base, and reading starts there.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from recordline.session import latest_batch, path_exists, remove_own_path

COMPACT_EVERY = 50
#: Number of a base that stands before all batches.
BEFORE_ALL = -1


@dataclass
class MergedTable:
    """``merge`` turns rows of several batches into one row per key."""

    spark: SparkSession
    folder: str
    schema: StructType
    merge: Callable[[DataFrame], DataFrame]
    compact_every: int = COMPACT_EVERY
    written: list[tuple[int, str]] = field(default_factory=list)

    def rows(self, before: int | None = None) -> DataFrame:
        """Rows, not merged yet, of the latest base and of every batch after it, below batch ``before``."""
        base = latest_batch(self.spark, f"{self.folder}/base", before)
        found = self.spark.createDataFrame([], self.schema)
        if path_exists(self.spark, f"{self.folder}/changes"):
            stored = StructType([*self.schema, StructField("batch_id", LongType())])
            batches = self.spark.read.schema(stored).parquet(f"{self.folder}/changes")
            after = F.col("batch_id") > (BEFORE_ALL if base is None else base)
            found = batches.filter(after & (F.col("batch_id") < (2**62 if before is None else before))).drop("batch_id")
        if base is not None:
            found = found.unionByName(self.spark.read.schema(self.schema).parquet(f"{self.folder}/base/batch_id={base}"))
        return found.select(*self.schema.names)

    def _write(self, rows: DataFrame, part: str, number: int) -> None:
        path = f"{self.folder}/{part}/batch_id={number}"
        rows.select(*self.schema.names).write.mode("overwrite").parquet(path)
        self.written.append((number, path))

    def replace(self, rows: DataFrame) -> None:
        """Start the table with ``rows``, before any batch."""
        self._write(rows, "base", BEFORE_ALL)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Merge one batch.  Folders that this object wrote go once two later bases hold their rows."""
        self._write(rows, "changes", batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            replaced = latest_batch(self.spark, f"{self.folder}/base", batch_id)
            self._write(self.merge(self.rows(batch_id + 1)), "base", batch_id)
            if replaced is not None:
                base = f"{self.folder}/base/batch_id={replaced}"  # a reader may still hold it
                old = [(n, path) for n, path in self.written if n <= replaced and path != base]
                for entry in old:
                    remove_own_path(self.spark, entry[1])
                    self.written.remove(entry)
