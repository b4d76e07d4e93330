"""SparkSession configuration tuned for these jobs. They also run on any other session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

# This logger emits a file-not-found warning with a stack trace for every glob path read.
_FILE_STREAM_SINK_LOGGER = (
    "org.apache.spark.sql.execution.streaming.sinks.FileStreamSink"
)

# Applied only if neither the cluster nor the caller has set a value.
_SQL_DEFAULTS = {
    # Keep per-drive streaming state on disk, since it would exhaust the heap much sooner.
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Sketches are grouped by model; the default of 128 groups would force sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Snapshots compress about 20x, so even a small file is worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "1m",
    # Avoid sorting wide rows when a task writes to only a few quarter or month partitions.
    _MAX_WRITERS_KEY: "8",
}


def build_session(
    app_name: str = "spindlewatch",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when running under spark-submit."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config(map=dict(settings or {}))
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _SQL_DEFAULTS.items():
        _set_if_unset(spark, key, value)
    spark._jvm.org.apache.logging.log4j.core.config.Configurator.setLevel(
        _FILE_STREAM_SINK_LOGGER, "ERROR"
    )
    return spark


@contextmanager
def one_listing_task_per_core(spark: SparkSession) -> Iterator[None]:
    """Limit file listing tasks for readers opened in this context. The default is one per file."""
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    changed = _set_if_unset(spark, key, str(spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        if changed:
            spark.conf.unset(key)


def allow_unsorted_writes(spark: SparkSession) -> None:
    """Enable concurrent partition writers to avoid a sort, unless already configured.

    The setting is not restored, as that could break a write that another thread has just planned.
    """
    _set_if_unset(spark, _MAX_WRITERS_KEY, _SQL_DEFAULTS[_MAX_WRITERS_KEY])


def limit_arrow_batches(spark: SparkSession, max_bytes: int) -> None:
    """Limit Arrow batches sent to Python to about ``max_bytes``, unless already configured.

    Each batch is buffered several times off-heap, in the executor and in its Python worker. The
    setting is not restored, because Spark reads it only when a plan is executed.
    """
    _set_if_unset(spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(max_bytes))


def _set_if_unset(spark: SparkSession, key: str, value: str) -> bool:
    if spark.conf.get(key, None) is not None:
        return False
    spark.conf.set(key, value)
    return True
