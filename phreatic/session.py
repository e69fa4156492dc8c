"""SparkSession setup and the default configuration that the jobs expect."""

from pyspark.sql import SparkSession

RUNTIME_DEFAULTS = {
    # Split a skewed join key across tasks even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A reading takes 6 bytes on disk and 16 in a shuffle. With Spark's default sizes, a partition
    # would hold minutes of work before being treated as skewed.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    # A document can reach 1 MB, so Spark's default batch of 4096 rows would not fit in task memory.
    "spark.sql.parquet.columnarReaderBatchSize": "128",
    # Each Arrow batch sent to a Python worker has several off-heap copies.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # A month-partitioned table has about 100 directories; listing them on the driver is faster than starting a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Writing a few rows to each of those directories has high per-file overhead, so avoid coalescing to one task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Keep the last value of a duplicate JSON key instead of failing to parse the whole document.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Late rows are never dropped, so streaming state is unbounded: keep it on disk, not on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # A stream-stream join has four state stores per partition, and each would preallocate megabytes even when empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply ``RUNTIME_DEFAULTS`` without overriding settings already configured on the session."""
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the one passed to ``spark-submit`` is used."""
    builder = (
        SparkSession.builder.appName("phreatic")
        .config("spark.ui.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=settings or {})
    )
    if master:
        builder = builder.master(master)
    return apply_defaults(builder.getOrCreate())
