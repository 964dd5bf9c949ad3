"""Session-level helpers: the shared work folder, checkpoints and size-checked broadcasts."""

from __future__ import annotations

import contextlib
import functools
import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Largest row count for which a join side is broadcast; beyond it the join shuffles.
BROADCAST_MAX_ROWS = 1_000_000


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at storage every executor can reach.
    Only a local session without the setting gets a fresh private folder, which
    is then registered as the session's checkpoint folder.
    """
    current = spark.conf.get(CHECKPOINT_CONF, None)
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running on a cluster")
    folder = tempfile.mkdtemp(prefix="arrears-checkpoint-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def ensure_checkpointing(spark: SparkSession) -> str:
    folder = checkpoint_dir(spark)
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


@functools.lru_cache(maxsize=1)
def library_digest() -> str:
    """Digest of this library's code and SQL files.

    Part of every default work folder, so stored loads and streaming
    checkpoints written by another version of the code are never picked up.
    """
    root = Path(__file__).parent
    h = hashlib.sha1()
    for path in sorted(p for p in root.rglob("*") if p.suffix in (".py", ".sql")):
        h.update(str(path.relative_to(root)).encode("utf-8"))
        h.update(path.read_bytes())
    return h.hexdigest()[:12]


def work_dir(spark: SparkSession, job: str, key: str) -> str:
    """A stable sub-folder of the shared folder for one job over one input and code version."""
    digest = hashlib.sha1(f"{key}|{library_digest()}".encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_dir(spark)}/arrears/{job}/{digest}"


def new_folder(spark: SparkSession, name: str) -> str:
    """A path nobody has used yet, below the shared folder."""
    return f"{checkpoint_dir(spark)}/arrears/tables/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as Parquet in the shared folder and reads it back.

    This cuts the lineage: a lost executor costs a read, not a recomputation.
    Unlike a checkpoint, the table forgets how its rows were partitioned, so a
    later join shuffles both sides anew and adaptive execution can split hot keys.
    """
    path = new_folder(df.sparkSession, name)
    with settings(df.sparkSession, SMALL_BATCHES):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Rows go to Python workers in pieces of a few megabytes, however long their texts are.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}


#: Tasks get few rows, however well those compress, so that sorting and grouping them doesn't spill to disk.
SMALL_TASKS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m", "spark.sql.files.maxPartitionBytes": "32m"}


#: Streaming state in RocksDB, which isn't bound by memory.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Without this, each of many small stores reserves megabytes of disk for its logs.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


@contextlib.contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """What runs within has these settings; the session's own return afterwards."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def state_on_disk(spark: SparkSession) -> contextlib.AbstractContextManager[None]:
    """Streams started within keep their state on disk."""
    return settings(spark, STATE_ON_DISK)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder (survives executor loss)."""
    ensure_checkpointing(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, bound: DataFrame | None = None) -> DataFrame:
    """Broadcast hint only after checking the row count; larger sides shuffle.

    ``bound`` is an optional plain table scan with at least as many rows as
    ``df`` (the table it is derived from); counting a Parquet scan reads only
    file footers, which is cheaper than running ``df`` twice.
    """
    rows = (bound if bound is not None else df).count()
    return F.broadcast(df) if rows <= max_rows else df


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists at ``path`` (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))
