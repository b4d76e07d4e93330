"""Direct loads from zipped daily files. Unreadable archives are reported and do not fail the job."""

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, get

from spindlewatch.catalog import query
from spindlewatch.functions.text import (
    is_blank,
    split_leading_fields,
    coalesce_text,
    strip_line_ending,
)
from spindlewatch.operators.named_fields import NamedLines, explode_block_lines
from spindlewatch.plans.ingest.scans import InferredLoad, infer_and_store
from spindlewatch.schema import CORE_COLUMNS, CORE_TYPES, column_type
from spindlewatch.sinks.reports import write_report
from spindlewatch.sinks.tables import write_table
from spindlewatch.sources.archives import extract_uploads, drop_corrupt_archives
from spindlewatch.sources.tables import ARCHIVES, read_table
from spindlewatch.workspace import checkpoint, new_folder, scratch_folder

log = logging.getLogger(__name__)

LINEAGE_COLUMNS = ("archive_id", "member", "line_no")

# Columns that the ``stacked`` table always has, even if they appear in no header.
STANDARD_COLUMNS = {
    **CORE_TYPES,
    "failure": "bigint",
    "datacenter": "string",
    "vault_id": "bigint",
    "smart_6_raw": "bigint",
    "smart_9_raw": "bigint",
    "smart_194_raw": "bigint",
}


@contextmanager
def _readable_archive_rows(inflated: DataFrame, output: str) -> Iterator[DataFrame]:
    """Yield the rows of readable archives; report the others in ``output/unreadable_archives``."""
    with scratch_folder(inflated.sparkSession) as scratch_dir:
        extracted = drop_corrupt_archives(inflated, scratch_dir)
        write_report(
            extracted.unreadable, output, "unreadable_archives", ["archive_id"]
        )
        if count := extracted.unreadable.count():
            log.warning(
                "%d archives could not be read; see %s/unreadable_archives",
                count,
                output,
            )
        else:
            log.info("every archive was read")
        yield extracted.rows


def run_model_counts(inflated: DataFrame, output: str) -> DataFrame:
    """Write line counts per model (the third field), excluding headers, to ``output/model_counts``.

    Lines are counted as they are decompressed; only per-archive counts are stored in between.
    """
    model_index = CORE_COLUMNS.index("model")
    fields = split_leading_fields(strip_line_ending(col("line")), model_index + 1)
    model = coalesce_text(get(fields, model_index), "").alias("model")
    archive_counts = (
        explode_block_lines(inflated.fillna("", "text"))
        .groupBy("archive_id", "file_name", "error", model)
        .agg(count_if(~is_blank(col("line"))).alias("drive_days"))
    )
    with _readable_archive_rows(archive_counts, output) as rows:
        nonzero_rows = rows.filter(col("drive_days") > 0)
        counts = checkpoint(
            nonzero_rows.groupBy("model").agg(F.sum("drive_days").alias("drive_days"))
        )
    write_report(counts, output, "model_counts", [desc("drive_days"), "model"])
    return counts


def run_stacked_load(
    inflated: DataFrame, output: str, declared: Mapping[str, str] = STANDARD_COLUMNS
) -> DataFrame:
    """Union all archive members by column name into the table ``output/stacked``.

    The schema has the ``declared`` columns plus every other column found in any header.
    """
    with _readable_archive_rows(inflated, output) as blocks:
        lines = NamedLines.from_blocks(blocks, list(declared))
        column_types = {
            name: declared.get(name) or column_type(name) for name in lines.names
        }
        return write_table(
            lines.table(column_types, LINEAGE_COLUMNS), output, "stacked"
        )


def run_inferred_load(inflated: DataFrame, output: str) -> InferredLoad:
    """Infer the schema and write the typed rows to ``output/typed``."""
    with _readable_archive_rows(inflated, output) as blocks:
        return infer_and_store(NamedLines.from_blocks(blocks), output, *LINEAGE_COLUMNS)


def _read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_uploads(read_table(spark, data_dir, ARCHIVES))


@query
def archive_model_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count drive-days per model directly from zipped daily files, excluding header rows."""
    output = output or new_folder(spark, "archive-counts")
    return run_model_counts(_read_uploads(spark, data_dir), output)


@query
def archive_union_by_name(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Union zipped daily files with differing schemas into one table by column name."""
    output = output or new_folder(spark, "archive-stack")
    return run_stacked_load(_read_uploads(spark, data_dir), output).select(
        *LINEAGE_COLUMNS, *STANDARD_COLUMNS
    )


@query
def archive_inferred_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load zipped daily files with schema inference; return each column's type and the row count."""
    output = output or new_folder(spark, "archive-load")
    return run_inferred_load(_read_uploads(spark, data_dir), output).columns
