"""Running streams and reading back what they wrote.

Update-mode results are written as a change log: every micro-batch goes to its
own ``batch_id=N`` folder, replaced whole when the batch is replayed after a
failure, so a replay changes nothing.  Readers take the latest row per key.
Now and then the writer stores these rows as a snapshot, so a log that grows
for ever costs readers no more than its last stretch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sluice.session import file_system

#: Folder of a change log's snapshots; Spark's readers skip names that start so.
SNAPSHOTS = "_snapshots"

#: Keeps the state of streams on disk and in memory outside the JVM's heap.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start ``writer`` with its checkpoint; by default process everything that
    is available now, in as many micro-batches as the source limits ask, and stop.

    State goes to RocksDB, so it may outgrow the executors' heap."""
    SparkSession.active().conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def changelog_writer(out_dir: str, keys: list[str] | None = None, every: int = 100) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that writes each batch to ``out_dir/batch_id=N``.

    Overwriting the batch's own folder makes a replayed batch harmless.  With
    ``keys`` the log is compacted after every ``every`` batches, see
    :func:`compact`.  Folders that this writer made and that the last but one
    compaction has replaced are removed then; readers had a whole interval to
    move on.
    """
    made: dict[int, list[str]] = {}

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, folder = batch.sparkSession, f"{out_dir}/batch_id={batch_id}"
        is_new = not _exists(spark, folder)
        batch.write.mode("overwrite").parquet(folder)
        if not keys:
            return
        if is_new:
            made.setdefault(batch_id, []).append(folder)
        if (batch_id + 1) % every == 0:
            snapshot = compact(spark, out_dir, batch.schema, keys, batch_id)
            for old in [n for n in made if n <= batch_id - every]:
                for path in made.pop(old):
                    _remove(spark, path)
            made.setdefault(batch_id, []).extend([snapshot] if snapshot else [])

    return write


def _exists(spark: SparkSession, path: str) -> bool:
    files, hpath = file_system(spark, path)
    return files.exists(hpath)


def _remove(spark: SparkSession, path: str) -> None:
    files, hpath = file_system(spark, path)
    files.delete(hpath, True)


def _numbered(spark: SparkSession, folder: str, prefix: str) -> dict[int, str]:
    """Sub-folders ``prefix=N`` that Spark finished writing, by ``N``."""
    if not _exists(spark, folder):
        return {}
    files, hpath = file_system(spark, folder)
    named = {str(f.getPath().getName()): str(f.getPath()) for f in files.listStatus(hpath) if f.isDirectory()}
    return {int(name.split("=")[1]): path for name, path in named.items() if name.startswith(f"{prefix}=") and _exists(spark, f"{path}/_SUCCESS")}


def compact(spark: SparkSession, out_dir: str, schema: T.StructType, keys: list[str], upto: int) -> str | None:
    """Write the latest row of each key, from all batches up to ``upto``, as a snapshot.

    Spark marks a folder once all of it is written, and readers take the last
    marked snapshot and the batches after it: they change over at once, and
    one that a crash cut short does not count and is written anew.  Returns the
    snapshot's folder, or nothing if it was complete before.
    """
    if upto in _numbered(spark, f"{out_dir}/{SNAPSHOTS}", "upto"):
        return None
    path = f"{out_dir}/{SNAPSHOTS}/upto={upto}"
    log = read_changelog(spark, out_dir, schema).where(F.col("batch_id") <= upto)
    _latest(log, keys).write.mode("overwrite").parquet(path)
    return path


def replaced_folders(spark: SparkSession, out_dir: str) -> list[str]:
    """Folders of a change log that its last snapshot replaces, such as those of earlier runs: they may be removed."""
    snapshots = _numbered(spark, f"{out_dir}/{SNAPSHOTS}", "upto")
    last = max(snapshots, default=-1)
    batches = _numbered(spark, out_dir, "batch_id")
    return [path for n, path in batches.items() if n <= last] + [path for n, path in snapshots.items() if n < last]


def read_changelog(spark: SparkSession, out_dir: str, schema: T.StructType) -> DataFrame:
    """Rows of a change log, with their ``batch_id``: all of them, or if it is compacted the last snapshot and what came after it."""
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    snapshots = _numbered(spark, f"{out_dir}/{SNAPSHOTS}", "upto")
    last = max(snapshots, default=-1)
    later = [path for n, path in _numbered(spark, out_dir, "batch_id").items() if n > last]
    reader = spark.read.schema(full)
    log = reader.parquet(snapshots[last]) if snapshots else spark.createDataFrame([], full)
    if not later:
        return log
    batches = reader.option("basePath", out_dir).parquet(*later)
    return log.unionByName(batches) if snapshots else batches


class CarriedState:
    """A small table that every micro-batch of a stream hands to the next.

    Each batch writes its own folder from what the one before it left, so a
    batch replayed after a failure reads the same rows again.  Folders that
    this run made go once two later batches have theirs.
    """

    def __init__(self, folder: str, schema: str):
        self.folder, self.schema = folder, schema
        self.made: set[int] = set()

    def _path(self, batch_id: int) -> str:
        return f"{self.folder}/batch_id={batch_id}"

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """What the batch before ``batch_id`` left; nothing for the first.

        A filter that lets nothing through tells Spark so: it then drops joins
        with this table, and the shuffles that they would need.
        """
        if batch_id:
            return spark.read.schema(self.schema).parquet(self._path(batch_id - 1))
        return spark.createDataFrame([], self.schema).where("false")

    def latest(self, spark: SparkSession) -> DataFrame:
        """What the last finished batch left."""
        return self.before(spark, max(_numbered(spark, self.folder, "batch_id"), default=-1) + 1)

    def leave(self, rows: DataFrame, batch_id: int) -> None:
        """Write what batch ``batch_id`` leaves to the next one."""
        spark = rows.sparkSession
        if not _exists(spark, self._path(batch_id)):
            self.made.add(batch_id)
        rows.write.mode("overwrite").parquet(self._path(batch_id))
        for old in [n for n in self.made if n < batch_id - 1]:
            self.made.remove(old)
            _remove(spark, self._path(old))


def _latest(log: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in log.columns if c not in keys]
    return log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("__r")).select(
        *keys, *[F.col(f"__r.{v}").alias(v) for v in values])


def latest_rows(spark: SparkSession, out_dir: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """Per key, the row written by the latest batch of a change log."""
    return _latest(read_changelog(spark, out_dir, schema), keys).drop("batch_id")
