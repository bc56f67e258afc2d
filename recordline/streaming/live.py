"""Live aggregates: running tables re-emitted whole on every trigger.

The aggregates are the batch operators of ``operators.aggregates`` applied
to a streaming DataFrame in complete output mode.  Each query keeps its own
offsets and state in its own checkpoint, so a restart keeps the totals
counted so far; state has one row per group (zones, states, partitions).

Two ways to start reading:

* from the start of the log (``starting="earliest"``), the default for a
  file log, where every existing file is history that has arrived;
* at the tail (``starting="latest"``): Kafka does this natively; for a file
  log the end offset of every partition is recorded when the query is
  built, and only later offsets pass (a join against one row per partition,
  broadcast after a size check).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordline.operators import aggregates as A
from recordline.operators.decode import decode_fields
from recordline.operators.joins import sized_broadcast
from recordline.schema import ZONE_TOPICS
from recordline.session import is_dir, latest_batch, path_exists, remove_own_path, table_path, work_path
from recordline.sources.messages import message_log, message_stream, on_topics

ZONE_QUERY = "conteo_por_zona"
STATE_QUERY = "ingresos_por_estado"
TOP_QUERY = "top_estados"
TALLY_QUERY = "conteo_por_topico"
PROGRESS_QUERY = "progreso_por_particion"


def log_stream(
    spark: SparkSession,
    base_dir: str,
    max_files_per_trigger: int | None = None,
    starting: str = "earliest",
    checkpoint: str | None = None,
) -> DataFrame:
    """The message log table of a folder of tables, read as a stream of its files.

    With ``starting="latest"`` the query skips what the log holds when it is
    first started; the recorded end offsets are kept beside the checkpoint,
    so a restarted query resumes instead of skipping again.
    """
    table = table_path(base_dir, "topic_messages")
    if is_dir(spark, table):
        stream = message_stream(spark, table, max_files_per_trigger=max_files_per_trigger)
    else:
        stream = message_stream(spark, base_dir, glob="topic_messages.parquet", max_files_per_trigger=max_files_per_trigger)
    if starting == "earliest":
        return stream
    if starting != "latest" or checkpoint is None:
        raise ValueError("starting is 'earliest' or 'latest'; 'latest' needs the query's checkpoint folder")
    return from_tail(stream, recorded_end_offsets(spark, message_log(spark, base_dir, decoding=False), checkpoint))


def recorded_end_offsets(spark: SparkSession, batch_log: DataFrame, checkpoint: str) -> DataFrame:
    """End offsets saved when a query is first started, read back on every later start."""
    path = f"{checkpoint.rstrip('/')}_start_offsets"
    if not path_exists(spark, path):
        end_offsets(batch_log).write.parquet(path)
    return spark.read.parquet(path)


def end_offsets(batch_log: DataFrame) -> DataFrame:
    """Current end of the log: greatest offset per (topic, partition), one row each."""
    return batch_log.groupBy("topic", "partition").agg(F.max("offset").alias("_end"))


def from_tail(stream: DataFrame, ends: DataFrame) -> DataFrame:
    """Keep only messages after the recorded end of their partition (new partitions pass whole)."""
    j = stream.join(sized_broadcast(ends), on=["topic", "partition"], how="left")
    return j.filter(F.col("_end").isNull() | (F.col("offset") > F.col("_end"))).drop("_end")


def zone_counts(stream: DataFrame) -> DataFrame:
    return A.count_by_zone(decode_fields(stream.filter(on_topics(ZONE_TOPICS)), ("zona", "topic_destino", "id_persona")))


def state_income(stream: DataFrame) -> DataFrame:
    return A.mean_income_by_state(decode_fields(stream.filter(on_topics(ZONE_TOPICS)), ("estado", "ingreso_mensual", "id_persona")))


def top_states(stream: DataFrame, k: int = 10) -> DataFrame:
    return state_income(stream).limit(k)


LIVE_QUERIES: dict[str, Callable[[DataFrame], DataFrame]] = {
    ZONE_QUERY: zone_counts,
    STATE_QUERY: state_income,
    TOP_QUERY: top_states,
    TALLY_QUERY: A.topic_tally,
    PROGRESS_QUERY: A.partition_progress,
}


def start_live(
    result: DataFrame,
    name: str,
    checkpoint: str,
    sink: str = "table",
    trigger: dict | None = None,
    display_rows: int = 20,
) -> StreamingQuery:
    """Start a complete-mode query named ``name``.

    ``sink="table"`` writes the whole result on every trigger and keeps it
    queryable as ``spark.table(name)``, also after a restart without new
    input; ``sink="console"`` prints it untruncated on every trigger.
    """
    w = result.writeStream.outputMode("complete").queryName(name).option("checkpointLocation", checkpoint)
    if sink == "console":
        w = w.format("console").option("truncate", "false").option("numRows", str(display_rows))
    elif sink == "table":
        w = w.foreachBatch(_table_writer(result, name, f"{checkpoint.rstrip('/')}_table"))
    else:
        w = w.format(sink)
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def _table_writer(result: DataFrame, name: str, folder: str) -> Callable[[DataFrame, int], None]:
    """Write each trigger's result beside the checkpoint and show the latest as the view ``name``."""
    spark, place, written = result.sparkSession, "_place", []

    def show(batch_id: int | None) -> None:
        if batch_id is None:
            spark.createDataFrame([], result.schema).createOrReplaceTempView(name)
            return
        rows = spark.read.parquet(f"{folder}/batch_id={batch_id}")
        rows.orderBy(place).drop(place).createOrReplaceTempView(name)

    def write(rows: DataFrame, batch_id: int) -> None:
        path = f"{folder}/batch_id={batch_id}"
        rows.withColumn(place, F.monotonically_increasing_id()).write.mode("overwrite").parquet(path)
        show(batch_id)
        written.append(path)
        if len(written) > 2:  # readers may still hold the one before
            remove_own_path(spark, written.pop(0))

    show(latest_batch(spark, folder))
    return write


@dataclass
class LiveJob:
    """Several live queries over one decoded stream, each with its own offsets and state."""

    spark: SparkSession
    queries: dict[str, StreamingQuery] = field(default_factory=dict)

    def await_all(self, poll_seconds: float = 0.5) -> None:
        """Wait until every query of this job has ended.

        Whichever query fails first, the others are stopped and its error is
        raised at once, instead of waiting on a query that still runs.  Only
        this job's queries are watched, not others of the session.
        """
        running = dict(self.queries)
        while running:
            for name, q in list(running.items()):
                try:
                    ended = q.awaitTermination(poll_seconds / max(len(running), 1))
                except Exception:
                    self.stop()
                    raise
                if ended or not q.isActive:
                    del running[name]
                    err = q.exception()
                    if err is not None:
                        self.stop()
                        raise err

    def stop(self) -> None:
        for q in self.queries.values():
            q.stop()


def start_live_job(
    spark: SparkSession,
    stream: DataFrame,
    checkpoint_root: str,
    names: tuple[str, ...] = (ZONE_QUERY, STATE_QUERY),
    sink: str = "table",
    trigger: dict | None = None,
) -> LiveJob:
    """Start the named live queries over one stream, concurrently."""
    job = LiveJob(spark)
    try:
        for n in names:
            job.queries[n] = start_live(LIVE_QUERIES[n](stream), n, f"{checkpoint_root.rstrip('/')}/{n}", sink, trigger)
    except Exception:
        job.stop()
        raise
    return job


def run_to_end(
    spark: SparkSession,
    base_dir: str,
    name: str,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
    starting: str = "earliest",
) -> DataFrame:
    """Drain the folder's message log through one live query and return its live table.

    The same ``checkpoint`` resumes the query with the totals counted so far.
    """
    checkpoint = checkpoint or work_path(spark, "live", name, unique=True)
    stream = log_stream(spark, base_dir, max_files_per_trigger, starting, checkpoint)
    q = start_live(LIVE_QUERIES[name](stream), name, checkpoint, trigger={"availableNow": True})
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return spark.table(name)
