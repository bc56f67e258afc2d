"""Which message positions a stream has handled, at one bit per offset.

An export that writes at least once may bring a position again at any later
time.  Offsets are cut into buckets of 32,768; a bucket is a bitmap, so telling
new positions from repeated ones is one equijoin by bucket, and a batch reads
only the range of buckets it touches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordline.schema import POSITION
from recordline.streaming.merged import MergedTable

BUCKET = ("topic", "partition", "bucket")
SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("bucket", T.LongType()),
        T.StructField("bits", T.BinaryType()),
    ]
)


def _union(bits: DataFrame) -> DataFrame:
    return bits.groupBy(*BUCKET).agg(F.bitmap_or_agg("bits").alias("bits"))


def _is_set(bits: Column, offset: Column) -> Column:
    at = F.bitmap_bit_position(offset)
    byte = F.conv(F.hex(F.substr(bits, (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, F.pmod(at, F.lit(8)).cast("int")) == 1


class HandledPositions:
    """The bitmaps in one folder, merged batch by batch."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = MergedTable(spark, folder, SCHEMA, _union)

    def unseen(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """The ``rows`` (with their position) that no batch before ``batch_id`` has handled."""
        bucket = F.bitmap_bucket_number("offset")
        first, last = rows.agg(F.min(bucket), F.max(bucket)).first()
        if first is None:
            return rows
        known = _union(self.table.rows(batch_id).filter(F.col("bucket").between(first, last)))
        known = known.select("topic", "partition", F.col("bucket").alias("_bucket"), F.col("bits").alias("_bits"))
        joined = rows.withColumn("_bucket", bucket).join(known, ["topic", "partition", "_bucket"], "left")
        return joined.filter(F.col("_bits").isNull() | ~_is_set(F.col("_bits"), F.col("offset"))).select(*rows.columns)

    def add(self, positions: DataFrame, batch_id: int) -> None:
        """Mark the positions of a batch as handled."""
        bits = positions.select(*POSITION).groupBy("topic", "partition", F.bitmap_bucket_number("offset").alias("bucket"))
        self.table.add(bits.agg(F.bitmap_construct_agg(F.bitmap_bit_position("offset")).alias("bits")), batch_id)
