"""Session settings and the shared folders jobs write to.

Jobs that checkpoint or land files write under the cluster's shared checkpoint folder,
read from the session. Only a local run may do without one and then gets a private folder; a
cluster never falls back to a machine-local path.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Where a session without a checkpoint folder keeps the private one made for it.
LOCAL_ROOT_CONF = "spark.hashtide.localCheckpointRoot"

# Settings the reports rely on; adaptive execution re-plans joins and splits skewed keys.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Window and running-total state lives in RocksDB on local disk, not on the JVM heap,
    # and checkpoints write only the changes of each micro-batch.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder of the session's checkpoints.

    This is ``spark.checkpoint.dir`` or else the folder set on the context. Without either, a
    local session gets a private folder; on a cluster, where machines would not see each
    other's files, it is an error.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.conf.get(LOCAL_ROOT_CONF, None)
    try:
        context = spark.sparkContext
    except PySparkNotImplementedError:
        # Sessions without a local SparkContext (Spark Connect) checkpoint on the server.
        context = None
    if not root and context is not None:
        root = context.getCheckpointDir()
    if not root:
        if context is None or not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all machines of the cluster share")
        root = tempfile.mkdtemp(prefix="hashtide-")
        spark.conf.set(LOCAL_ROOT_CONF, root)
    root = root.rstrip("/")
    if context is not None and not context.getCheckpointDir():
        context.setCheckpointDir(f"{root}/rdd")
    return root


def work_dir(spark: SparkSession, name: str, fresh: bool = False) -> str:
    """A folder for job ``name`` under the checkpoint root; ``fresh`` adds a unique suffix."""
    suffix = f"-{uuid.uuid4().hex[:12]}" if fresh else ""
    return f"{checkpoint_root(spark)}/hashtide/{name}{suffix}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a new Parquet table in the shared checkpoint folder and read it.

    Used where several branches or rounds read one intermediate: without it each would repeat
    the work from the scan. It also cuts lineage, so losing an executor later does not recompute
    from the source, and readers get column pruning and a size that plans can rely on.
    """
    path = work_dir(df.sparkSession, "intermediate", fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
