"""Session helpers: building a session and finding a shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC so calendar days do not move with the
# machine's zone, adaptive execution so shuffle sizes follow the data.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (running totals per day, per year, per word) in RocksDB,
    # so a large vocabulary does not have to fit in executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "quarry",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the package defaults applied.

    On a cluster ``master`` stays ``None`` and the launcher decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, creating a local one only if none is set.

    On a cluster ``spark.checkpoint.dir`` names a folder every executor can
    reach; it is used as is, and a cluster session without it is refused.
    Only a local session without the setting (a local run or a test) gets a
    fresh local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="quarry-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared checkpoint folder.

    Jobs that must write files (exports, stream checkpoints, snapshots) put
    them here so that every executor sees the same path. The folder itself is
    not created; writers create it.
    """
    base = ensure_checkpoint_dir(spark).rstrip("/")
    # The checkpoint folder of a context is a subfolder named by a UUID; use
    # its parent so that work folders of one application stay together.
    parent = base.rsplit("/", 1)[0] if "/" in base else base
    return f"{parent}/quarry-work/{purpose}-{uuid.uuid4().hex}"
