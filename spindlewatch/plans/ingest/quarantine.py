"""Convert raw day files into a typed table, quarantining invalid lines with a rejection reason."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size, when

from spindlewatch.catalog import query
from spindlewatch.functions.dates import quarter_label
from spindlewatch.functions.numbers import valid_capacity
from spindlewatch.functions.text import coalesce_text
from spindlewatch.operators.named_fields import NamedLines
from spindlewatch.schema import CORE_COLUMNS, POWER_ON_HOURS, column_type
from spindlewatch.sinks.tables import write_table
from spindlewatch.sources.listing import is_csv
from spindlewatch.sources.tables import LINES, read_table, ensure_parallelism
from spindlewatch.workspace import new_folder

LOADED = "loaded"

_QUARANTINE_COLUMNS = ("path", "line_no", "line", "reason")


@dataclass(frozen=True)
class IngestResult:
    """The stored outputs of an ingest run. Every non-blank data line is in exactly one of them."""

    snapshots: DataFrame
    quarantine: DataFrame


def line_status(lines: NamedLines) -> Column:
    """Return the first validation rule that a line fails, or ``loaded`` if it is valid."""
    return (
        when(size("fields") != col("header_width"), "field_count")
        .when(lines.value("date", "date").isNull(), "bad_date")
        .when(lines.value("serial_number").isNull(), "no_serial")
        .when(lines.value("model").isNull(), "no_model")
        .when(lines.value("failure").isin("0", "1"), LOADED)
        .otherwise("bad_failure")
    )


def run_ingest(raw_lines: DataFrame, output: str) -> IngestResult:
    """Validate the lines and overwrite ``output/lines`` with loaded and quarantined partitions.

    ``outcome=loaded`` is partitioned by quarter and has the union of all header columns, matched by
    name. ``outcome=quarantined`` has the raw ``line`` and the ``reason`` instead. A single write
    produces both, so each line is read, parsed and validated once.
    """
    declared_columns = [*CORE_COLUMNS, POWER_ON_HOURS]
    lines = NamedLines.from_lines(
        raw_lines.filter(is_csv(col("path"))), declared_columns
    )
    is_valid = col("status") == LOADED
    validated = (
        lines.with_column("status", line_status(lines))
        .with_column("outcome", when(is_valid, LOADED).otherwise("quarantined"))
        .with_column("reason", when(~is_valid, col("status")))
        .with_column("line", when(~is_valid, col("line")))
        .with_column("positions", when(is_valid, col("positions")))
        .with_column(
            "quarter", coalesce_text(quarter_label(lines.value("date", "date")), "none")
        )
    )
    column_types = {name: column_type(name) for name in lines.names} | {"date": "date"}
    typed_rows = validated.table(
        column_types, [*_QUARANTINE_COLUMNS, "outcome", "quarter"]
    )
    typed_rows = typed_rows.withColumn("capacity_bytes", valid_capacity())
    stored = write_table(typed_rows, output, "lines", "outcome", "quarter")
    return IngestResult(
        stored.filter(col("outcome") == LOADED).drop("outcome", "line", "reason"),
        stored.filter(col("outcome") != LOADED).select(*_QUARANTINE_COLUMNS),
    )


@query
def ingest_with_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the raw files and return each data line as ``loaded`` or with its rejection reason."""
    lines = ensure_parallelism(read_table(spark, data_dir, LINES), "path", "line_no")
    result = run_ingest(lines, output or new_folder(spark, "ingest"))
    loaded = result.snapshots.select(
        "path",
        "line_no",
        lit(LOADED).alias("status"),
        col("date").alias("day"),
        *CORE_COLUMNS[1:],
        POWER_ON_HOURS,
    )
    quarantined = result.quarantine.select(
        "path", "line_no", col("reason").alias("status")
    )
    return loaded.unionByName(quarantined, allowMissingColumns=True)
