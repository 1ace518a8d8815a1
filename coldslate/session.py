"""SparkSession creation and recommended configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    # On large clusters, popular items can cause partition skew even after salting.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative and streaming jobs checkpoint often, so clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Delete shuffle files when a query finishes instead of waiting for garbage collection.
    SHUFFLE_CLEANUP: "true",
    # Use RocksDB because streaming state retains every key and would outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; ``overrides`` take precedence."""
    builder = SparkSession.builder.appName("coldslate")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(overrides or {})}
    ).getOrCreate()


def free_shuffles_promptly(spark: SparkSession) -> None:
    """Enable eager shuffle cleanup on an existing session unless it is already configured."""
    if spark.conf.get(SHUFFLE_CLEANUP, None) is None:
        spark.conf.set(SHUFFLE_CLEANUP, "true")
