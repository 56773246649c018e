"""SparkSession builders with the configuration that the jobs are tuned for.

The library works with any session and never modifies the SQL config of a caller-supplied one.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Per-household streaming state never expires, so keep it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Sketches are grouped by month and category; the default of 128 groups would force a full sort.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Iterative jobs and restarted streams rerun the same plans; let them reuse the compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Local inputs are only a few megabytes, so the defaults would process them on a single core.
LOCAL_SETTINGS = {
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}


def create_cluster_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session whose master and resources come from ``spark-submit``."""
    options = {**SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("tallyhouse").config(map=options).getOrCreate()


def create_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session with ``cores`` threads."""
    parallelism = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return create_cluster_session({**LOCAL_SETTINGS, **parallelism, **(settings or {})})
