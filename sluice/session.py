"""Spark session settings and the shared working folder for jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall clock for window bounds, adaptive
# execution for runtime re-planning (partition coalescing, skew-join splits),
# Arrow for the few pandas-backed operators.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

#: Folders that :func:`fresh_dir` named inside the innermost :func:`working_tables` block.
_named: ContextVar[list[str] | None] = ContextVar("named", default=None)


def build_session(master: str | None = None, app_name: str = "sluice", conf: dict | None = None) -> SparkSession:
    """Return a session with the settings the operators expect.

    On a cluster, leave ``master`` unset so the launcher decides; in local runs
    pass ``local[N]``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Window bounds and dates are computed in UTC; pin the session zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints, stream state and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``; that setting is used as it
    is.  Only a local session without it (a test or a laptop run) gets a fresh
    temporary folder, recorded in the session so later calls share it; on a
    cluster a missing setting is an error, since a machine-local folder would
    not be visible to the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="sluice-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused sub-folder of the working folder, named for its purpose."""
    path = f"{work_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
    if (named := _named.get()) is not None:
        named.append(path)
    return path


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and ``path`` as it takes it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the working folders that the jobs of a ``with`` block made once it ends.

    Many jobs return a DataFrame that still reads such folders, so write or
    collect every result inside the block.  Folders go whether or not the block
    fails.  Those of blocks around this one, of other threads and of other runs stay.
    """
    named: list[str] = []
    token = _named.set(named)
    try:
        yield
    finally:
        _named.reset(token)
        for path in named:
            files, hpath = file_system(spark, path)
            files.delete(hpath, True)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a new folder of the working folder and return it read back.

    Later steps then start from files that every executor can read, so neither
    a second use nor a lost executor repeats the work behind them.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
