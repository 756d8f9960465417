"""Session construction and the shared work folder.

Jobs that write intermediate tables or run streams need a folder that every
executor can reach.  That folder is the cluster's ``spark.checkpoint.dir``; it
is read from the session and never invented on a cluster.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffle partitions are coalesced by AQE towards this size; scans read
    # splits of up to 256 MB of files.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Lookup dimensions are hinted explicitly; automatic broadcast stays at a
    # modest size so nothing that grows with the data is ever broadcast.
    "spark.sql.autoBroadcastJoinThreshold": str(20 * 1024 * 1024),
    # Streaming state (for example every seen line id) lives in RocksDB, off
    # the JVM heap, and is checkpointed incrementally.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "quayline",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's).

    On a cluster the setting is required.  Under a ``local`` master every task
    runs on this machine, so an unset folder is replaced by a fresh temporary
    one, registered as the context's checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quayline-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write intermediate "
            "tables need a folder shared by all executors")
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh sub-folder of the shared work folder for one run of ``job``."""
    return f"{checkpoint_root(spark)}/quayline/{job}/{uuid.uuid4().hex}"
