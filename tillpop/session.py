"""Session helpers: a tuned SparkSession and the shared working folder.

Jobs that write intermediate or final folders put them under the folder the
cluster names in ``spark.checkpoint.dir``.  That folder must be shared by all
executors (HDFS, S3, a network mount).  Only a local-mode session without the
setting gets a private folder of its own, so tests and laptops work unchanged.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings the jobs are designed around.  Adaptive execution coalesces small
# shuffle partitions and splits skewed ones at run time; the RocksDB state
# store keeps streaming state (distinct pairs) off the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tillpop",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    local_cores = _local_cores(master)
    if local_cores:
        # Folder listing runs as a Spark job with one task per folder, up to
        # 10,000; on a single machine a task per core lists a log of many
        # small delivery folders several times faster.
        builder = builder.config("spark.sql.sources.parallelPartitionDiscovery.parallelism",
                                 str(local_cores))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _local_cores(master: str | None) -> int | None:
    """Core count of a ``local[N]`` / ``local[*]`` master, else None."""
    if not master or not master.startswith("local"):
        return None
    inner = master[len("local"):].strip("[]").split(",")[0]
    if inner in ("", "*"):
        return os.cpu_count() or 1
    return int(inner) if inner.isdigit() else None


@contextmanager
def listing_by_core(spark: SparkSession) -> Iterator[None]:
    """Meanwhile, folders are listed by a few tasks a core.

    Spark lists up to 10,000 folders or files with a task for each, which takes far longer to
    schedule than to do.
    """
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(min(int(previous), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session runs in local mode, a fresh private folder is created and set, so
    that ``DataFrame.checkpoint`` works too.  A cluster session without the
    setting is an error: a machine-local folder would not survive the loss of
    that machine, and executors could not see it.
    """
    context = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if configured:
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="tillpop-")
    spark.conf.set(CHECKPOINT_DIR_KEY, local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder (not created)."""
    return os.path.join(shared_dir(spark), "tillpop", *parts)


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    The result is read back from reliable storage, so a lost executor does
    not force the work that produced it to run again, and every later use sees
    the same rows even where the producing plan is not deterministic.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
