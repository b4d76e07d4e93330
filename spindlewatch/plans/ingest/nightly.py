"""Incremental nightly load of unprocessed day files, including late-arriving ones.

Each run writes its rows, then its file list, to its own partition. Publishing the file list commits
the run. A run interrupted before the commit is retried with the same run number and overwrites its
partition. File listing, comparison and reading all happen on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from spindlewatch.catalog import query
from spindlewatch.functions.dates import LATER_QUARTER, timestamp_ntz_literal
from spindlewatch.operators.lookup import join_lookup
from spindlewatch.operators.totals import count_exposure
from spindlewatch.schema import CORE_SCHEMA
from spindlewatch.sinks.file_tree import restore_files
from spindlewatch.sinks.tables import StoredTable
from spindlewatch.sources.day_files import parse_core_rows, is_day_file
from spindlewatch.sources.listing import list_files
from spindlewatch.sources.tables import LINES, read_table
from spindlewatch.sources.text_lines import scan_listed
from spindlewatch.workspace import checkpoint, new_folder, scratch_folder


@dataclass(frozen=True)
class NightlyLoad:
    """Incremental loader for the ``drive_days`` and ``loaded_files`` tables under ``output``."""

    spark: SparkSession
    output: str

    @property
    def drive_days(self) -> StoredTable:
        """The loaded rows, each with its source ``path`` and its ``load_run``."""
        return self._table("drive_days", f"path string, {CORE_SCHEMA}")

    @property
    def loaded_files(self) -> StoredTable:
        """The persistent log of which ``path`` was loaded in which ``load_run``."""
        return self._table("loaded_files", "path string")

    def run(self, landing_dir: str) -> int:
        """Load the new day files under ``landing_dir`` and return the run number."""
        run_number = self.loaded_files.manifest().version + 1
        landed_files = list_files(self.spark, landing_dir).filter(
            is_day_file(col("path"))
        )
        new_files = checkpoint(
            landed_files.join(self.loaded_files.read(), "path", "left_anti")
        )
        new_rows = parse_core_rows(scan_listed(new_files, landing_dir))
        for table, df in ((self.drive_days, new_rows), (self.loaded_files, new_files)):
            table.publish(
                table.stage(df.withColumn("load_run", lit(run_number))),
                [str(run_number)],
            )
        return run_number

    def rows_per_file(self) -> DataFrame:
        """Return the run number and the stored row and failure counts for each loaded file."""
        counts = count_exposure(self.drive_days.read(), "path")
        return (
            self.loaded_files.read()
            .join(counts, "path", "left")
            .fillna(0)
            .toDF("path", "loaded_in_run", "table_rows", "failures")
        )

    def _table(self, name: str, columns: str) -> StoredTable:
        schema = f"{columns}, load_run int"
        return StoredTable(self.spark, f"{self.output}/{name}", schema, col("load_run"))


@query
def ingest_new_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run three nightly loads: files landed before 2026, the remaining files, and a no-op rerun."""
    lines = read_table(spark, data_dir, LINES)
    landed_early = F.max("modified_at") < timestamp_ntz_literal(LATER_QUARTER.first)
    lines = join_lookup(
        lines, lines.groupBy("path").agg(landed_early.alias("early")), ["path"]
    )
    loader = NightlyLoad(spark, output or new_folder(spark, "nightly-load"))
    with scratch_folder(spark) as landing_dir:
        restore_files(lines.filter(col("early")), landing_dir)
        loader.run(landing_dir)
        restore_files(lines.filter(~col("early")), landing_dir)
        loader.run(landing_dir)
        loader.run(landing_dir)
    return loader.rows_per_file()
