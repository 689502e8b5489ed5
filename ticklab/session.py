"""Session settings and shared folders.

Jobs that write (sinks, streams, lineage cuts) put their files under the shared
folder the cluster names in ``spark.checkpoint.dir``. When that setting is absent
and Spark runs in local mode, a fresh folder under the system temp directory is
taken for the session; on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on for their semantics (not only for speed):
# - duplicate JSON keys resolve to the last occurrence, as a JSON decoder does;
# - time text is parsed strictly (an impossible date such as day 32 is no time,
#   not rolled into the next month as the legacy parser would).
SEMANTIC_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.legacy.timeParserPolicy": "CORRECTED",
}
# Adaptive execution coalesces small shuffles and splits skewed join partitions.
PERFORMANCE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


# Streaming state (seen poll ids, per-key counts, latest rows) grows with the data,
# as nothing is dropped for lateness: keep it in RocksDB, off the JVM heap, unless
# the session already names a provider. A restarted query keeps the provider its
# checkpoint was written with.
STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs need. Idempotent; returns the session."""
    for key, value in {**SEMANTIC_CONF, **PERFORMANCE_CONF}.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    if not spark.conf.get(STATE_STORE_KEY, None):
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_PROVIDER)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). If
    neither is set and the master is local, a new temp folder is made and
    registered as the checkpoint folder; on a cluster this raises instead.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="ticklab-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/ticklab-runs/{name}-{uuid.uuid4().hex[:12]}"
