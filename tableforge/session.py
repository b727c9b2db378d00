"""Spark session settings and the shared work folder.

Jobs that write (loads, refreshes, streams) put their files under the shared
folder the cluster names in ``spark.checkpoint.dir``. Only a local-mode session
without that setting, as on a laptop or in tests, gets a folder of its own; on a
cluster the setting is required, since a machine-local folder is not visible to
other executors and is lost with its machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC display, adaptive execution for runtime
# re-planning (partition coalescing, skew-join splitting, broadcast conversion).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Checkpoint files of small measured join sides are removed once unreferenced,
    # so a long-running stream does not accumulate them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def local_session(app_name: str = "tableforge", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development and tests, with the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


# Target bytes of input per shuffle partition when sizing from the input; adaptive
# execution coalesces partitions that turn out smaller.
PARTITION_BYTES = 256 * 1024 * 1024


def configure(spark: SparkSession, input_bytes: int | None = None) -> SparkSession:
    """Apply the recommended SQL settings to an existing (cluster) session.

    With ``input_bytes``, the total size of the tables a job reads, the
    shuffle partition count is sized so each holds about ``PARTITION_BYTES``
    of input, never fewer than the cluster's cores, unless the session's own
    configuration already names a count.
    """
    for key, value in RECOMMENDED_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)
    if input_bytes is not None and not spark.sparkContext.getConf().contains("spark.sql.shuffle.partitions"):
        count = partitions_for(input_bytes, spark.sparkContext.defaultParallelism)
        spark.conf.set("spark.sql.shuffle.partitions", str(count))
    return spark


def partitions_for(input_bytes: int, cores: int) -> int:
    """Shuffle partitions holding about ``PARTITION_BYTES`` of input each, at least one per core."""
    return max(cores, 1, -(-int(input_bytes) // PARTITION_BYTES))


def checkpoint_base(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A local-mode session without one gets a fresh local folder; a cluster
    session without one is an error.
    """
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tableforge-checkpoints-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def work_root(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared checkpoint folder for one run's outputs."""
    return f"{checkpoint_base(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
