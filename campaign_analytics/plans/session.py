"""Session settings the jobs are designed for on a large cluster.

Pass them to ``SparkSession.builder.config(map=CLUSTER_CONF)``; the jobs never
change session settings themselves. Adaptive execution sizes shuffle partitions
from the data, turns joins to broadcasts when a side proves small at run time
and splits skewed join partitions; the fixed numbers below are starting points
for inputs of many terabytes.
"""

CLUSTER_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    # Upper bound before coalescing: enough partitions that none exceeds executor memory.
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.files.maxPartitionBytes": "256m",
    # Explicit broadcasts are size-checked by the jobs; this caps automatic ones.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming state for the running totals keeps every line id: keep it on disk.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}
