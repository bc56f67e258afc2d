"""Aggregate building blocks with exact, order-independent results.

A mean of doubles summed in floating point depends on the order rows reach
the aggregate, so a streamed result and a batch result of the same rows can
differ in the last digits.  ``mean_parts`` sums finite values as decimals
instead, which is exact and mergeable across partial aggregates, and keeps
a plain double mean as the fallback for NaN, infinities and values beyond
the decimal range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUM_TYPE = "decimal(38,8)"


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def mean_parts(x: Column, prefix: str, skip_nan: bool = False) -> list[Column]:
    """Partial aggregates for ``mean_final``.

    With ``skip_nan`` only finite values count; otherwise NaN propagates to
    the mean as ``avg`` does.
    """
    if skip_nan:
        x = F.when(_finite(x), x)
    dec = x.try_cast(SUM_TYPE)
    return [
        F.try_sum(dec).alias(f"{prefix}_sum"),
        F.count(x).alias(f"{prefix}_n"),
        F.sum(x).alias(f"{prefix}_dsum"),
        F.count_if(x.isNotNull() & dec.isNull()).alias(f"{prefix}_bad"),
    ]


def merge_parts(prefix: str) -> list[Column]:
    """Re-aggregate partials of ``mean_parts`` (for a second grouping level)."""
    return [
        F.try_sum(f"{prefix}_sum").alias(f"{prefix}_sum"),
        F.sum(f"{prefix}_n").alias(f"{prefix}_n"),
        F.sum(f"{prefix}_dsum").alias(f"{prefix}_dsum"),
        F.sum(f"{prefix}_bad").alias(f"{prefix}_bad"),
    ]


def mean_final(prefix: str) -> Column:
    """The mean from ``mean_parts``: NULL with no values, else the exact decimal mean."""
    n = F.col(f"{prefix}_n")
    s = F.col(f"{prefix}_sum")
    exact = s.cast("double") / n
    fallback = F.col(f"{prefix}_dsum") / n
    return (
        F.when(n == 0, F.lit(None).cast("double"))
        .when((F.col(f"{prefix}_bad") > 0) | s.isNull(), fallback)
        .otherwise(exact)
    )

