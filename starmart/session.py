"""Session helpers: where a job may write its intermediate and published tables."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

RECOMMENDED_CONF = {
    # Runtime re-planning: coalesce small shuffles, split skewed join partitions, and switch a join to
    # broadcast once a side is measured small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def scale_conf(input_bytes: int, executor_cores: int, executors: int, partition_bytes: int = 128 << 20) -> dict[str, str]:
    """Settings sized to the input volume and the cluster.

    The initial shuffle partition count targets ``partition_bytes`` per partition for a shuffle as
    large as the input (and at least two waves of the cluster's cores); adaptive execution then
    coalesces small partitions and splits skewed ones at run time. Scans split files at the same size.
    """
    cores = max(1, executor_cores * executors)
    partitions = max(2 * cores, -(-input_bytes // partition_bytes))
    return {
        **RECOMMENDED_CONF,
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
        # Split a skewed join partition even when the next operator (such as keep-first per order
        # line) then needs its own shuffle; that shuffle is preceded by a map-side limit.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Joins are broadcast only when a side is measured below this size at run time.
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 << 20),
    }


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names shared storage and is always read from the session. Only when it
    is unset and the master is local is a fresh temporary folder taken and registered as the checkpoint
    folder: on a cluster, other machines would not see it, so there the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        root = tempfile.mkdtemp(prefix="starmart-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``SparkContext.checkpoint`` has a folder, using ``spark.checkpoint.dir`` when set."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_root(spark: SparkSession, purpose: str, *keys: str) -> str:
    """A folder for this application under the checkpoint root, named by ``purpose`` and ``keys``."""
    digest = hashlib.sha1("\x00".join(keys).encode()).hexdigest()[:12] if keys else "default"
    return f"{checkpoint_root(spark)}/starmart/{spark.sparkContext.applicationId}/{purpose}/{digest}"


def read_if_present(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was ever written there; any other failure is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and return it as read back from there.

    Cuts the lineage: the steps behind ``df`` run once, and a lost executor loses none of their result.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/starmart/{spark.sparkContext.applicationId}/{purpose}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
