"""Session helpers: a recommended session config and a shared work folder.

Jobs that write intermediate tables or cut lineage put them under the folder
named by ``spark.checkpoint.dir``. On a cluster that setting must point at
shared storage; only a local session without it gets a private folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
import zipfile

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"


def build_session(master: str = "local[*]", app: str = "marquee", **conf) -> SparkSession:
    """Create (or get) a session with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads the checkpoint folder from the session. A local-mode session that
    has none gets a fresh private folder; any other session must set it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder on shared storage; "
                "checkpoints and intermediate tables are written there"
            )
        root = tempfile.mkdtemp(prefix="marquee-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def state_path(spark: SparkSession, name: str, data_dir: str) -> str:
    """A path for what later runs over the same data folder shall find again.

    It lies in the folder that ``spark.checkpoint.dir`` names; without that
    setting it lasts as long as the session's own checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return f"{root.rstrip('/')}/{name}-{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Save ``df`` to the checkpoint folder and continue from the saved copy.

    The frame is cached while it is written, so it is computed once; the
    saved copy survives executor loss and keeps the physical partitioning.
    """
    checkpoint_root(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    saved = df.checkpoint(eager=True)
    df.unpersist()
    return saved


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table under the checkpoint folder and read it back.

    Used for tables that later steps scan many times: a columnar, vectorised
    scan with column pruning beats re-reading a row checkpoint, and the copy
    on shared storage survives executor loss.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def keep(df: DataFrame) -> DataFrame:
    """Cache ``df`` until ``release`` is called."""
    sc = df.sparkSession.sparkContext
    sc._marquee_kept = [*getattr(sc, "_marquee_kept", []), df.persist(StorageLevel.MEMORY_AND_DISK)]
    return df


def release(spark: SparkSession) -> None:
    """Drop what operators keep cached for results that are written by now.

    A result that is read again later is still right; it is computed anew.
    """
    sc = spark.sparkContext
    for df in getattr(sc, "_marquee_kept", []):
        df.unpersist()
    sc._marquee_kept = []


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster when its input has fewer
    partitions than there are cores, as a small input file gives; large
    inputs are left as they are."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def ship_package(spark: SparkSession) -> None:
    """Get a session ready for this package's Arrow-batched Python functions.

    The functions refer to the package's modules; a zip of it is added to the
    session's Python files, once per session, as the package need not be
    installed on the executors. Unless the session says otherwise, batches are
    bounded by bytes, since ten thousand long texts can fill a worker's memory.
    """
    if spark.conf.get(BATCH_BYTES_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_KEY, BATCH_BYTES)
    sc = spark.sparkContext
    if getattr(sc, "_marquee_shipped", False):
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="marquee-py-"), "marquee.zip")
    with zipfile.ZipFile(target, "w") as zf:
        for folder, _, files in os.walk(pkg):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(target)
    sc._marquee_shipped = True


def by_key(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition ``df`` on a unique key into the session's shuffle
    partition count, for CPU-heavy per-row work that follows a small shuffle:
    an explicit count keeps adaptive execution from merging the rows into a
    single task, and a unique key cannot skew."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(parts, df.sparkSession.sparkContext.defaultParallelism), key)
