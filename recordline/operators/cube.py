"""People and incomes for every combination of dimensions, with exact medians.

A median needs its group's incomes in order, and the grand total is one group.
So equal incomes are first counted together, all groups are put in one order
that is spread over the cluster, and running counts find the middle ones.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordline.functions.text import fold_label
from recordline.operators.ranges import scan
from recordline.operators.sequence import write_sequenced
from recordline.session import work_path, written

DIMENSIONS = ("estado", "ocupacion", "nivel_estudios")
SLICE = 1 << 20  # distinct incomes


def _subsets(rows: DataFrame, dimensions: tuple[str, ...]) -> DataFrame:
    """Each row once per subset of the dimensions: ``dimensiones`` names the subset, the others are null."""
    subsets = [s for n in range(len(dimensions), -1, -1) for s in combinations(dimensions, n)]
    kept = [
        F.struct(
            F.lit(",".join(s)).alias("dimensiones"),
            *(F.when(F.lit(d in s), F.col(d)).alias(d) for d in dimensions),
        )
        for s in subsets
    ]
    rest = [c for c in rows.columns if c not in dimensions]
    return rows.select(*rest, F.inline(F.array(*kept)))


def _medians(incomes: DataFrame, size: int) -> DataFrame:
    """``mediana_ingreso`` per ``grp`` of ``grp, income, people``, one row per group and income."""
    spark = incomes.sparkSession
    folder = work_path(spark, "income_order", unique=True)
    write_sequenced(incomes, ["grp", "income"], f"{folder}/ordered", f"{folder}/unnumbered")
    rows = scan(spark.read.parquet(f"{folder}/ordered"), ["grp"], "seq", "people", "up_to", "sum", True, size)
    rows = rows.join(incomes.groupBy("grp").agg(F.sum("people").alias("total")), "grp")
    low, high = (F.min(F.when(2 * F.col("up_to") >= F.col("total") + k, F.col("income"))) for k in (0, 1))
    return rows.groupBy("grp").agg(((low + high) / 2).alias("mediana_ingreso"))


def income_cube(people: DataFrame, dimensions: tuple[str, ...] = DIMENSIONS, size: int = SLICE) -> DataFrame:
    """People, mean and median of the finite incomes for all combinations of folded labels and all subtotals.

    ``people`` has one row per person with the dimensions and
    ``ingreso_mensual``.  Within a subset of dimensions a null is a value like
    others; ``dimensiones`` tells it from a dimension that is left out.
    """
    x = F.col("ingreso_mensual").cast("double")
    income = F.when(~F.isnan(x) & (F.abs(x) != float("inf")), x + 0.0)  # -0.0 and 0.0 are one income
    clean = people.select(*(fold_label(d).alias(d) for d in dimensions), income.alias("income"))
    counted = clean.groupBy(*dimensions, "income").agg(F.count(F.lit(1)).alias("people"))
    groups = ("dimensiones", *dimensions)
    grp = F.md5(F.to_json(F.struct(*groups)))
    values = _subsets(counted, dimensions).groupBy(*groups, "income").agg(F.sum("people").alias("people"))
    values = written(values.withColumn("grp", grp), "income_counts")
    total = F.col("income").try_cast("decimal(25,8)") * F.col("people").try_cast("decimal(12,0)")  # fits 38 digits
    known = F.when(F.col("income").isNotNull(), F.col("people"))
    sums = values.groupBy("grp", *groups).agg(
        F.sum("people").alias("personas"),
        F.sum(known).alias("known"),
        F.when(F.count_if(F.col("income").isNotNull() & total.isNull()) == 0, F.try_sum(total)).alias("exact"),
        F.sum(F.col("income") * F.col("people")).alias("rough"),
    )
    medians = _medians(values.filter("income is not null").select("grp", "income", "people"), size)
    mean = F.coalesce(F.col("exact").cast("double"), F.col("rough")) / F.col("known")
    return sums.join(medians, "grp", "left").select(*groups, "personas", mean.alias("promedio_ingreso"), "mediana_ingreso")
