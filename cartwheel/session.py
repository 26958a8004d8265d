"""Session settings that suit these jobs at scale.

The jobs shuffle the events twice (repeat removal) and join them once; partitions should stay
around a few hundred MB so sorts and windows fit in executor memory and skewed partitions stand
out. Adaptive execution then coalesces small partitions and splits skewed join partitions.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def settings_for(input_bytes: int, target_partition_bytes: int = TARGET_PARTITION_BYTES) -> dict[str, str]:
    """SQL settings for a job reading about ``input_bytes`` of Parquet."""
    partitions = max(8, -(-int(input_bytes * 3) // target_partition_bytes))
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
    }


def tune(spark: SparkSession, input_bytes: int) -> None:
    """Applies ``settings_for(input_bytes)`` to the session."""
    for key, value in settings_for(input_bytes).items():
        spark.conf.set(key, value)
