"""Session settings for running the jobs on a cluster, and the shared folder they write under."""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

TARGET_SHUFFLE_PARTITION_BYTES = 256 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, target_bytes: int = TARGET_SHUFFLE_PARTITION_BYTES, minimum: int = 200) -> int:
    """A starting shuffle partition count so each reducer gets about ``target_bytes``.

    AQE coalesces small partitions at run time, so erring high is cheap;
    erring low makes reducers spill.
    """
    return max(minimum, math.ceil(input_bytes / target_bytes))


def cluster_conf(input_bytes: int, checkpoint_dir: str) -> dict[str, str]:
    """Settings for a large run: adaptive execution with skew splitting, sized shuffles,
    bounded broadcasts, a RocksDB state store for the streams and a shared checkpoint folder."""
    return {
        "spark.checkpoint.dir": checkpoint_dir,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_SHUFFLE_PARTITION_BYTES),
        "spark.sql.shuffle.partitions": str(shuffle_partitions_for(input_bytes)),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Published tables, staging folders and stream checkpoints of the jobs
    live under it, so every executor can reach them and they survive the
    loss of any one machine. A session without that setting falls back to
    a folder inside the catalog's warehouse location.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_starweave"
    return d.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give the context a reliable checkpoint folder under ``shared_dir`` if it has none yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/checkpoints")
