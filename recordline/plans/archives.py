"""Archive jobs: write normalised records in three formats, read old archives back.

Archives are written under ``<root>/<run>/<subscriber>/<format>/``.  When no
root is given, a fresh folder under the session's checkpoint root is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordline.operators import archive as Arc
from recordline.operators import decode as D
from recordline.schema import DEFAULT_RUN_ID, POSITION
from recordline.session import work_path, written
from recordline.sinks import archive as W
from recordline.sinks.topics import write_to_topic_folders
from recordline.sources.messages import message_log
from recordline.sources.tables import read_table

DEFAULT_SUBSCRIBER = "archivo"


def _filled(spark: SparkSession, base_dir: str, run_id: str) -> DataFrame:
    return D.fill_absent_fields(message_log(spark, base_dir), run_id)


def _root(spark: SparkSession, root: str | None) -> str:
    return root or work_path(spark, "archives", unique=True)


def archive_json_lines(
    spark: SparkSession, base_dir: str, run_id: str = DEFAULT_RUN_ID, subscriber: str = DEFAULT_SUBSCRIBER, root: str | None = None
) -> DataFrame:
    """Write the JSON Lines archive and return it read back with the record schema."""
    path = W.archive_dir(_root(spark, root), run_id, subscriber, "json")
    W.write_json_lines(_filled(spark, base_dir, run_id), path)
    return W.read_json_lines(spark, path)


def archive_csv(
    spark: SparkSession, base_dir: str, run_id: str = DEFAULT_RUN_ID, subscriber: str = DEFAULT_SUBSCRIBER, root: str | None = None
) -> DataFrame:
    """Write the CSV archive and return it read back with the same conventions."""
    path = W.archive_dir(_root(spark, root), run_id, subscriber, "csv")
    W.write_csv(_filled(spark, base_dir, run_id), path)
    return W.read_csv(spark, path)


def export_sql_script(
    spark: SparkSession, base_dir: str, run_id: str = DEFAULT_RUN_ID, subscriber: str = DEFAULT_SUBSCRIBER, root: str | None = None
) -> DataFrame:
    """Write the SQL script and return its statements in script order.

    The definition is the first partition of a union with the INSERTs, so it
    lands in the first part file and comes first in the result; no sort is
    needed.  The result is the statement table itself, since statements may
    hold line breaks inside quoted text that a line-by-line read of the
    script would split.
    """
    path = W.archive_dir(_root(spark, root), run_id, subscriber, "sql")
    filled = written(_filled(spark, base_dir, run_id), "sql_records")  # so that messages are decoded once
    W.write_sql_script(spark, filled, path)
    return W.sql_script(spark, filled).select("statement")


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "archive_lines")


def reload_json_archive(spark: SparkSession, base_dir: str, quarantine: str | None = None) -> DataFrame:
    """Typed records of the JSON archive lines; lines that are not records go to ``quarantine``."""
    quarantine = quarantine or work_path(spark, "json_quarantine", unique=True)
    lines = _lines(spark, base_dir)
    Arc.json_quarantine(lines).write.parquet(quarantine)
    return Arc.reload_json_archive(lines)


def reload_csv_archive(spark: SparkSession, base_dir: str, quarantine: str | None = None) -> DataFrame:
    """Typed records of the CSV archive files; broken records go to ``quarantine``."""
    quarantine = quarantine or work_path(spark, "csv_quarantine", unique=True)
    parsed = written(Arc.parsed_csv_archive(_lines(spark, base_dir)), "csv_archive")
    Arc.csv_quarantine(parsed).write.parquet(quarantine)
    return Arc.reload_csv_archive(parsed)


def archive_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive lines and CSV records the readers leave out, with the reason."""
    return Arc.archive_quarantine(_lines(spark, base_dir))


def dedupe_archive_replays(spark: SparkSession, base_dir: str) -> DataFrame:
    """First line and copies of each (file, demo_id, id_persona) in old archives."""
    return Arc.dedupe_archive_replays(Arc.archived_records(_lines(spark, base_dir)))


def archive_format_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records present in only one of a stem's JSON and CSV archives."""
    lines = _lines(spark, base_dir)
    return Arc.archive_format_agreement(Arc.archived_records(lines), lines.select("file_name"))


def repair_archives(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild one archive per run and subscriber from files that a crash left out of step.

    Writes it in all three formats by ``stem`` under ``root``, with what can't
    be used in ``quarantine``, and returns its records.
    """
    root = _root(spark, root)
    lines = _lines(spark, base_dir)
    records = written(Arc.all_records(lines), "archived_records")
    nobody = records.filter("id_persona is null").select(
        *Arc.LINE_KEYS, F.lit("no_id").alias("reason"), F.array(F.lit("id_persona")).alias("fields"), W.json_line().alias("text")
    )
    Arc.archive_quarantine(lines).unionByName(nobody).write.parquet(f"{root}/quarantine")
    repaired = written(Arc.repaired_records(records.filter("id_persona is not null")), "repaired_archives")
    W.write_archives_by("stem", repaired, root)
    return repaired


def republish_archive(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Publish each first archived JSON record once more to its target topic; return the messages."""
    out_path = out_path or work_path(spark, "republished", unique=True)
    msgs = Arc.republish_messages(Arc.reload_json_archive(_lines(spark, base_dir)))
    write_to_topic_folders(msgs, out_path, extra=("file_name", "first_line_no"))
    schema = "file_name string, first_line_no bigint, topic string, key binary, value binary"
    return spark.read.schema(schema).parquet(out_path).select("file_name", "first_line_no", "topic", "key", "value")
