"""Every version of each person's record, with the time in which it was current.

A person's messages are compared in one window, so records are shuffled once.
One person may have a tenth of all messages: those of people with very many are
numbered in order and compared within slices of the numbering, and only a
slice's last record is carried to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordline.operators.positions import WINNER_ORDER
from recordline.operators.ranges import previous_in_order, scan
from recordline.operators.sequence import write_sequenced
from recordline.schema import FIELD_NAMES
from recordline.session import work_path, written

SLICE = 1 << 15  # messages
PERSON = ("demo_id", "id_persona")


def person_versions(records: DataFrame, size: int = SLICE) -> DataFrame:
    """One row per version: its 16 fields, ``version`` from 1, ``valid_from``, ``valid_to`` and its ``messages``.

    ``records`` are identified records with position and timestamp; copies of
    a position count once.  A version ends where any field differs from the
    message before, so a value that returns later is a new version.
    """
    path = work_path(records.sparkSession, "identified_records", unique=True)
    records.write.option("compression", "zstd").parquet(path)
    records = records.sparkSession.read.parquet(path)
    many = records.groupBy(*PERSON).count().filter(F.col("count") > size)
    many = written(many.select(*[F.col(c).alias(f"many_{c}") for c in PERSON]), "people_with_many_messages")
    if many.isEmpty():
        return _within_people(records)
    same = [F.col(c).eqNullSafe(F.col(f"many_{c}")) for c in PERSON]
    few = records.join(F.broadcast(many), same, "left_anti")  # at most one person in ``size`` messages has many
    return _within_people(few).unionByName(_within_slices(records.join(F.broadcast(many), same, "left_semi"), size))


def _within_people(records: DataFrame) -> DataFrame:
    """The versions of people whose messages each fit a window."""
    ordered = Window.partitionBy(*PERSON).orderBy(*WINNER_ORDER)
    place, record = F.struct(*WINNER_ORDER), F.struct(*FIELD_NAMES)
    copy = F.lag(place).over(ordered).eqNullSafe(place)
    begins = ~F.lag(record).over(ordered).eqNullSafe(record)
    rows = records.select("*", (~copy).cast("long").alias("counts"), begins.alias("begins"))
    rows = rows.withColumn("nth", F.sum("counts").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    rows = rows.withColumn("all", F.sum("counts").over(Window.partitionBy(*PERSON))).filter("begins")
    return rows.select(
        *FIELD_NAMES,
        F.row_number().over(ordered).cast("long").alias("version"),
        F.col("timestamp").alias("valid_from"),
        F.lead("timestamp").over(ordered).alias("valid_to"),
        (F.coalesce(F.lead("nth").over(ordered), F.col("all") + 1) - F.col("nth")).alias("messages"),
    )


def _within_slices(records: DataFrame, size: int) -> DataFrame:
    """The versions of people with any number of messages."""
    spark = records.sparkSession
    folder = work_path(spark, "person_versions", unique=True)
    record = F.struct(*FIELD_NAMES)
    person = F.to_json(F.struct("demo_id", "id_persona"))  # never null, and tells a null run from any text
    ordered = records.distinct().select(person.alias("person"), *WINNER_ORDER, record.alias("record"))
    write_sequenced(ordered, ["person", *WINNER_ORDER], f"{folder}/ordered", f"{folder}/unnumbered")
    rows = spark.read.parquet(f"{folder}/ordered").select("person", "seq", "timestamp", "record")
    rows = rows.withColumn("slice", F.floor(F.col("seq") / size))
    rows = previous_in_order(rows, ["person"], ["seq"], "record", "before", "slice")
    same = F.col("before").isNotNull() & F.col("before").eqNullSafe(F.col("record"))
    rows = rows.select("person", "seq", "timestamp", "record", (~same).cast("long").alias("begins"))
    rows = scan(rows, ["person"], "seq", "begins", "version", "sum", True, size)
    first = F.min(F.struct("seq", "timestamp", "record")).alias("first")
    versions = written(rows.groupBy("person", "version").agg(first, F.count(F.lit(1)).alias("messages")), "versions")
    following = versions.select("person", (F.col("version") - 1).alias("version"), F.col("first.timestamp").alias("valid_to"))
    return versions.join(following, ["person", "version"], "left").select(
        "first.record.*", "version", F.col("first.timestamp").alias("valid_from"), "valid_to", "messages"
    )
