"""Table maintenance: compact the small files from daily loads into a few large files per month.

Each load appends its rows to a partition named after the delivery date. Compaction moves the rows
of all such partitions into monthly partitions and publishes the result atomically.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count_distinct,
    count_if,
    input_file_name,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from spindlewatch.catalog import query
from spindlewatch.functions.dates import month_label
from spindlewatch.functions.numbers import WIDE_INTEGER
from spindlewatch.functions.parsing import parse
from spindlewatch.functions.rates import failed
from spindlewatch.functions.text import UNKNOWN, coalesce_text, null_if_empty
from spindlewatch.sinks.tables import StoredTable, open_table
from spindlewatch.sources.tables import read_snapshots, create_small_dataframe
from spindlewatch.workspace import new_folder

# Each file is written by a single task, so this also bounds a task's input size.
ROWS_PER_FILE = 1_000_000

_UNCOMPACTED_PREFIX = "delivered-"


def store_deliveries(snapshots: DataFrame, path: str) -> None:
    """Append rows to the table at ``path``, partitioned by delivery date."""
    partition_expr = concat(
        lit(_UNCOMPACTED_PREFIX), col("delivered_at").cast("date").cast("string")
    )
    StoredTable(
        snapshots.sparkSession, path, snapshots.schema.toDDL(), partition_expr
    ).append(snapshots)


def compact(
    spark: SparkSession, path: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Rewrite only the months that have uncompacted rows, and return the whole table.

    The staged files are read back and published only if their row counts and checksums match.
    """
    table = StoredTable(spark, path, open_table(spark, path).schema, _month())
    if uncompacted := [
        p for p in table.manifest().writes if p.startswith(_UNCOMPACTED_PREFIX)
    ]:
        partitions_to_replace = {
            *uncompacted,
            *table.rows_per_part(table.read(uncompacted)),
        }
        rows = table.read(partitions_to_replace)
        expected_checksums = _checksums(rows)
        files_per_month = {
            month: -(-count // rows_per_file) for month, count, _ in expected_checksums
        }
        staged = table.stage(
            _repartition_by_output_file(rows, files_per_month), maxRecordsPerFile=0
        )
        if _checksums(table.read_writes(staged)) != expected_checksums:
            raise RuntimeError(
                f"the compacted files differ from {path}, which stays as it was"
            )
        table.publish(staged, partitions_to_replace)
    return table.read()


def month_summary(snapshots: DataFrame) -> DataFrame:
    """Summarize the contents and file count of a stored snapshot table by month."""
    return snapshots.groupBy(_month().alias("month")).agg(
        F.count("*").alias("row_count"),
        count_if(failed()).alias("failures"),
        count_distinct(null_if_empty("serial_number")).alias("drives"),
        count_distinct(col("delivered_at").cast("date")).alias("delivery_days"),
        count_distinct("file").alias("files"),
    )


def _month() -> Column:
    return coalesce_text(month_label(parse("date", "date")), UNKNOWN)


def _repartition_by_output_file(
    rows: DataFrame, files_per_month: dict[str, int]
) -> DataFrame:
    """Distribute each month's rows, including duplicates, evenly across its output files.

    Partition IDs are assigned explicitly; hash partitioning would give some tasks several files
    and others none.
    """
    partition_offsets = accumulate(files_per_month.values(), initial=0)
    file_plan = create_small_dataframe(
        rows.sparkSession,
        zip(files_per_month, files_per_month.values(), partition_offsets, strict=False),
        "_month string, _files int, _first int",
    )
    # A row's position in a file scan is stable across task retries, so the salt is too.
    salted = rows.withColumn("_place", F.hash(monotonically_increasing_id()))
    repartitioned = salted.join(
        broadcast(file_plan), _month() == col("_month")
    ).repartitionById(
        sum(files_per_month.values()), col("_first") + pmod("_place", "_files")
    )
    return repartitioned.drop("_place", *file_plan.columns)


def _checksums(rows: DataFrame) -> list[tuple]:
    """Return each month's row count and order-independent sum of row hashes."""
    checksum = F.sum(xxhash64("*").cast(WIDE_INTEGER))
    return sorted(
        map(tuple, rows.groupBy(_month()).agg(F.count("*"), checksum).collect())
    )


@query
def compact_snapshot_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the snapshots by delivery date, compact them, and summarize the new files by month."""
    path = f"{output or new_folder(spark, 'compaction')}/snapshots"
    if not StoredTable(spark, path, "").manifest().version:
        store_deliveries(read_snapshots(spark, data_dir), path)
    return month_summary(compact(spark, path).withColumn("file", input_file_name()))
