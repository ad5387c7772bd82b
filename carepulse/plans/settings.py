"""Session settings for running the jobs on a cluster.

The jobs never set session options themselves; whoever builds the session
can start from ``cluster_settings``. The admissions shrink to a few cells per
municipality before any shuffle, so shuffle partitions follow the cores and the
shuffled volume, not the size of the input. Adaptive execution then coalesces
small partitions, splits skewed ones and turns joins with a small measured side
into broadcasts (only sides under the broadcast threshold, by their measured size).
"""

from __future__ import annotations

import math

MIB = 1024 * 1024


def cluster_settings(executor_cores: int, shuffled_bytes: int = 0, partition_bytes: int = 256 * MIB) -> dict[str, str]:
    """Spark settings for ``executor_cores`` cores in total and the largest shuffle expected, if it is known."""
    # at least two waves of tasks so stragglers overlap with other work
    partitions = max(2 * executor_cores, math.ceil(shuffled_bytes / partition_bytes), 200)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * MIB),
        "spark.sql.parquet.filterPushdown": "true",
    }
