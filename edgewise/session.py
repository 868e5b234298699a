"""Storage locations and lineage cuts shared by the iterative and multi-stage jobs.

Jobs that must survive executor loss or a restart keep their intermediates in durable
storage: the folder the cluster names in ``spark.checkpoint.dir``. Nothing here picks a
machine-local temporary folder on a cluster; a private folder is only created when the
session runs in local mode and no checkpoint folder was configured.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Session settings the jobs are planned for: adaptive execution re-plans joins from
# measured sizes (broadcasting only what turned out small), splits skewed shuffle
# partitions in joins, and merges small shuffle partitions.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.files.maxPartitionBytes": "256MB",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_settings(spark: SparkSession) -> None:
    """Set :data:`RECOMMENDED_SETTINGS` on a session (runtime SQL settings only)."""
    for key, value in RECOMMENDED_SETTINGS.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory). When it is
    unset and the session runs in local mode, a fresh private folder is made and set; on
    a cluster an unset folder is an error, since executors need shared storage."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="edgewise-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder for one job run."""
    return f"{checkpoint_root(spark).rstrip('/')}/edgewise/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and return a plan that starts
    from the saved copy. Reliable checkpoints survive executor loss. Used where a result
    is read several times (e.g. written in several text styles) and computing it once
    matters more than keeping its partitioning."""
    checkpoint_root(df.sparkSession)
    # A reliable checkpoint writes in a second job; caching first spares recomputing df.
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within this context each job's shuffle files are removed when it ends. For jobs that save
    their result: a long series of them would otherwise fill the disk with shuffles that
    nothing reads again. Cached data stays."""
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, before)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Spark can reach."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a folder written by a Spark job finished: its ``_SUCCESS`` marker exists."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path``; empty when it does not exist."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def complete_attempt(spark: SparkSession, folder: str) -> str | None:
    """The first finished write under ``folder``: a subfolder ``attempt=...`` holding a
    ``_SUCCESS`` marker, or None."""
    for name in list_dir(spark, folder):
        if name.startswith("attempt=") and is_complete(spark, f"{folder.rstrip('/')}/{name}"):
            return f"{folder.rstrip('/')}/{name}"
    return None


def finished_parts(spark: SparkSession, folder: str) -> list[str]:
    """The finished attempt in each subfolder of ``folder`` that has one. A job stopped while it
    commits leaves an unfinished attempt with some of its files, which is not listed."""
    attempts = (complete_attempt(spark, f"{folder.rstrip('/')}/{part}") for part in list_dir(spark, folder))
    return [path for path in attempts if path is not None]


def write_once(df: DataFrame, folder: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> str:
    """Write ``df`` (Parquet, or ``fmt="text"`` for one string column) into a fresh
    ``attempt=<id>`` subfolder of ``folder``, unless an earlier attempt already finished;
    return the finished attempt's path.

    Retried steps of a restarted job therefore neither duplicate nor delete output: an
    interrupted attempt is left in place (Spark commits a folder's files only at the end
    of the job, so it is empty apart from temporary files) and a new one is written."""
    spark = df.sparkSession
    done = complete_attempt(spark, folder)
    if done is not None:
        return done
    path = f"{folder.rstrip('/')}/attempt={uuid.uuid4().hex[:16]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with shuffles_removed(spark):
        writer.format(fmt).save(path)
    return path


def set_modification_time(spark: SparkSession, path: str, millis: int) -> None:
    """Set a file's modification time (used to order landing files by arrival)."""
    p, fs = _hadoop_path(spark, path)
    fs.setTimes(p, int(millis), -1)


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
