"""Session helpers: where durable intermediate data and stream checkpoints live.

Streaming checkpoints, archives and lineage-cutting tables must sit on storage
every executor and the driver share.  The cluster names that folder in
``spark.checkpoint.dir``; this module reads it from the session.  Only a
local-mode session (tests, a laptop) with no setting gets a fresh folder of
its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    ``spark.checkpoint.dir`` is fixed when the session starts.  A local-mode
    session started without it gets one fresh folder for its lifetime.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    if not (sc.master or "").startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder that all executors share; "
            "it holds stream checkpoints and intermediate tables"
        )
    app = sc.applicationId
    if app not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="recordline-")
        sc.setCheckpointDir(os.path.join(_LOCAL_ROOTS[app], "rdd"))
    return _LOCAL_ROOTS[app]


def work_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path under the checkpoint root; ``unique`` appends a fresh run id."""
    segs = [checkpoint_root(spark), *parts]
    if unique:
        segs.append(uuid.uuid4().hex[:12])
    return "/".join(s.strip("/") if i else s for i, s in enumerate(segs))


def table_path(base_dir: str, name: str) -> str:
    """Path of one named Parquet table in a folder of tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def builder(app_name: str = "recordline", master: str | None = None) -> SparkSession.Builder:
    """A session builder with the settings every job here assumes.

    UTC session time, adaptive execution with partition coalescing and skew
    handling, and no web UI.  Shuffle partition counts are left to the
    cluster's configuration; AQE coalesces small shuffles at run time.
    """
    b = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if master:
        b = b.master(master)
    return b


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether the path names a folder."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def latest_batch(spark: SparkSession, folder: str, before: int | None = None) -> int | None:
    """The greatest N (below ``before``) of the completely written folders ``batch_id=N``, if there is one."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
    numbers = sorted((int(n[9:]) for n in names if n.startswith("batch_id=")), reverse=True)
    done = (n for n in numbers if path_exists(spark, f"{folder}/batch_id={n}/_SUCCESS"))
    return next((n for n in done if before is None or n < before), None)


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job itself wrote earlier in the same run."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the checkpoint root and read back: later steps neither repeat its work nor keep its lineage."""
    path = work_path(df.sparkSession, name, unique=True)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
