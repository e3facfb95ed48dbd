"""Spark session defaults and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"

# Settings every job relies on.  The session time zone only matters for
# display and for casts without an explicit zone; the library itself builds
# time buckets from epoch microseconds, so results do not depend on it.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.json.enablePartialResults": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Windowed aggregates and stream-stream joins keep their state in RocksDB
    # (off-heap, spills to local disk, checkpointed incrementally) instead of
    # executor heap maps.  The provider is fixed when a checkpoint is created.
    STATE_STORE:
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "claimwise", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` to the
    data (roughly input bytes / 128 MB); AQE coalesces small partitions.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def stateful_session(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` for streams that keep state.

    Every batch opens and commits each partition of each state store, however few rows
    it has, so there is one partition per core instead of one per shuffle partition.
    State is kept in RocksDB whatever the calling session uses.  Both hold from a
    checkpoint's first batch on; a restarted stream goes on with those it began with.
    """
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            own.conf.set(key, value)
    partitions = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    own.conf.set("spark.sql.shuffle.partitions", str(partitions))
    own.conf.set(STATE_STORE, DEFAULT_CONF[STATE_STORE])
    # A commit writes the batch's changes, not whole database files.
    own.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    # Counting the rows of a store costs a lookup for every row written.
    own.conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")
    # A batch has few files; small splits let every core parse a part of them.
    own.conf.set("spark.sql.files.openCostInBytes", str(256 << 10))
    return own


def shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can see, from ``spark.checkpoint.dir``.

    A cluster names it in its configuration.  When it is unset (a local run or
    a test) a fresh folder is created and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="claimwise-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared folder for one job run."""
    path = os.path.join(shared_dir(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")
    return path


def materialize(df):
    """Write ``df`` once as a Parquet table in the shared folder and read it back.

    Spark does not share work between two branches of a plan that read the
    same DataFrame; a job that reads an expensive intermediate (parsed claims,
    feature views, a pass of the trailing-window engine) more than once
    writes it here first.  Unlike an RDD checkpoint this computes the plan
    once, and later reads prune columns and push filters into the scan.  The
    table lives in the shared folder, so it survives lost executors.
    """
    spark = df.sparkSession
    path = run_dir(spark, "materialized")
    df.write.parquet(path)
    return spark.read.parquet(path)
