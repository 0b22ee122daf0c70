"""Spark session set-up and the shared folder for written intermediate tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app: str = "billframe", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    Checkpoint files a job writes are removed by Spark once nothing refers to
    them any more.

    On a cluster, pass ``master=None`` and let ``spark-submit`` decide; size
    ``spark.sql.shuffle.partitions`` to the data (adaptive execution then
    coalesces small partitions and splits skewed ones).
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written intermediate tables.

    It is read from ``spark.checkpoint.dir``.  Only a local session without
    that setting gets a fresh folder of its own, which is then registered as
    the checkpoint folder; a cluster session without it is an error, because
    a machine-local folder is not visible to every executor.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="billframe-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` writes below the shared folder."""
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


#: Folders given out inside of ``temporary_work_dirs``, for each block that is open.
_given: list[list[str]] = []


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """The path of a fresh folder below the shared folder, unique to this run; Spark creates it on writing."""
    folder = f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
    if _given:
        _given[-1].append(folder)
    return folder


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that this run has made, on whatever file system it lies."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def temporary_work_dirs(spark: SparkSession) -> Iterator[None]:
    """Remove the folders that ``new_work_dir`` gives out within the block, once it has ended well.

    For blocks that write their result elsewhere: nothing read lazily from those
    folders may be used afterwards.  After an error they stay.
    """
    _given.append([])
    try:
        yield
    except BaseException:
        _given.pop()
        raise
    for folder in _given.pop():
        remove_folder(spark, folder)
