"""Dense sequence numbers over an ordered table, without a single-task window.

The table is range-partitioned and sorted on the order columns and written
once; each Spark partition then numbers its rows locally, and the start of
each partition is a prefix sum over per-partition counts (one row per
partition).  Writing first makes the numbering stable when tasks rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def write_sequenced(df: DataFrame, order_cols: list[str], path: str, scratch: str, first: int = 0) -> int:
    """Write ``df`` to ``path`` with a dense ``seq`` from ``first`` in ``order_cols`` order; return the row count."""
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    local = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), 33))
    )
    local.write.mode("overwrite").parquet(scratch)
    staged = spark.read.parquet(scratch)
    counts = staged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("_pid", "_n", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    numbered = staged.join(F.broadcast(bases.select("_pid", "_base")), on="_pid").withColumn(
        "seq", F.col("_base") + F.col("_local") + first
    )
    numbered.drop("_pid", "_local", "_base").sortWithinPartitions("seq").write.mode("overwrite").parquet(path)
    total = bases.agg(F.sum("_n")).first()[0]
    return int(total or 0)
