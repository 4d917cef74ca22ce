"""Session settings and the shared work folder the jobs write to."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app_name: str = "fleetops",
                  shuffle_partitions: int = 8) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE on, no UI, and
    Arrow batches to Python bounded in bytes (see ``RUNTIME_SETTINGS``)."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    for key, value in RUNTIME_SETTINGS.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Runtime settings the jobs rely on; all can be set on a running session.
# Arrow batches sent to Python helpers close at 64 MiB as well as at the row
# limit, so a batch of large photos or documents stays bounded.
RUNTIME_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 << 20),
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on to an existing session.

    For sessions made elsewhere (a cluster's own): adaptive execution with
    skew-join splitting, and Arrow batches to Python bounded in bytes.
    """
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (a shared file system every executor sees);
    jobs never fall back to a machine-local folder there.  In local mode an
    unset setting gets a fresh temporary folder, the way tests run.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = sc.getConf().get("spark.checkpoint.dir", None)
        if not found:
            try:
                found = spark.conf.get("spark.checkpoint.dir")
            except Exception:
                found = None
        if not found:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "spark.checkpoint.dir is not set; point it at a shared folder")
            found = tempfile.mkdtemp(prefix="fleetops-ckpt-")
        sc.setCheckpointDir(found)
        found = sc.getCheckpointDir() or found
    return found.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job, below the checkpoint root or the open ``scratch`` folder."""
    return f"{_SCRATCH.get() or f'{checkpoint_root(spark)}/fleetops'}/{name}-{uuid.uuid4().hex[:12]}"


_SCRATCH: ContextVar[str | None] = ContextVar("scratch", default=None)
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Jobs run inside this block keep no intermediate files.

    Tables below ``work_path`` go to a folder of the block's own, which is
    deleted at its end, and shuffle files go as soon as their query ends.
    A result that outlives the block must be stored at a path made before it.
    """
    folder = work_path(spark, "scratch")
    outer, before = _SCRATCH.set(folder), spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        _SCRATCH.reset(outer)
        spark.conf.set(_FREE_SHUFFLES, before)
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def spread(df: DataFrame, *cols: str) -> DataFrame:
    """The rows spread evenly over all cores, for steps that call a file system for each row.

    Such rows are small but slow.  Adaptive execution would gather them by
    their bytes into a few tasks, so the number of partitions is given.
    """
    return df.repartition(4 * df.sparkSession.sparkContext.defaultParallelism, *cols)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python code on executors can open the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return os.fspath(path)
