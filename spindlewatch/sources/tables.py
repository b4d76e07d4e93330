"""Read the tables in a data directory, each stored as a ``<name>.parquet`` file or directory."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SNAPSHOTS = "drive_snapshots"
LINES = "snapshot_lines"
ARCHIVES = "snapshot_archives"
REVISIONS = "snapshot_revisions"
PREFIX_RULES = "prefix_rules"
REPORT_PERIODS = "report_periods"

# Approximate input size per core for each micro-batch when a stream processes a backlog.
_BATCH_BYTES_PER_CORE = 1 << 30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed but uncleaned drive snapshots from ``data_dir``."""
    return read_table(spark, data_dir, SNAPSHOTS)


def batch_bytes(spark: SparkSession) -> int:
    """Return the target micro-batch input size in bytes for this cluster."""
    return spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream the table ``name`` from ``data_dir``, including both existing and new files."""
    return (
        spark.readStream.schema(read_table(spark, data_dir, name).schema).option(
            "maxBytesPerTrigger", batch_bytes(spark)
        )
        # The file source requires a directory or glob; braces turn a single file path into a glob.
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from values already on the driver, such as fitted coefficients."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def ensure_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to the default parallelism, but only if ``df`` has fewer partitions than that."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *keys)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )
