"""Session settings and the shared checkpoint folder.

Jobs that cut lineage (positions over sorted results, hierarchy walks, stream
state) write to the folder named by ``spark.checkpoint.dir``.  On a cluster this
must be a shared file system; only a local-mode session, which is its own
cluster, gets a temporary folder when the setting is absent.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for: UTC session time, adaptive execution with
# partition coalescing and skew-join splitting (forced even where the split
# adds a shuffle, since joins keyed by one attempt or episode can be hot), and
# Arrow for pandas exchange.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # In Spark 4.1 a union can report a partitioning that its rows don't have, so that groups fall apart.
    "spark.sql.unionOutputPartitioning": "false",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "gradeflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with ``RECOMMENDED_CONF`` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, activating ``spark.checkpoint.dir`` if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured and sc.master.startswith("local"):
        # A local-mode session is its own cluster: a fresh folder on this
        # machine is shared by every task.
        configured = tempfile.mkdtemp(prefix="gradeflow-checkpoints-")
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store or HDFS path) before running this job")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the checkpoint folder for one job's intermediate tables."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet under ``spark.checkpoint.dir`` and read it back."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
