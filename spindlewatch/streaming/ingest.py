"""Streaming ingestion of daily files and the revision feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from spindlewatch.catalog import query
from spindlewatch.functions.dates import day_partition
from spindlewatch.functions.text import non_empty
from spindlewatch.plans.ingest.dedupe import KEY
from spindlewatch.plans.ingest.revisions import (
    VALUES,
    VERSION_SCHEMA,
    has_key,
    is_applicable,
    latest_version,
    revision_versions,
)
from spindlewatch.schema import CORE_COLUMNS, CORE_SCHEMA
from spindlewatch.session import one_listing_task_per_core
from spindlewatch.sinks.file_tree import restored_tree
from spindlewatch.sources.day_files import parse_core_rows
from spindlewatch.sources.listing import is_csv, list_files
from spindlewatch.sources.tables import REVISIONS, stream_table
from spindlewatch.sources.text_lines import is_hidden, scan_listed, stream_lines
from spindlewatch.streaming.runner import StreamJob, StreamTarget
from spindlewatch.workspace import (
    checkpoint,
    checkpoint_to_parquet,
    new_folder,
    scratch_folder,
)


def start_file_ingest(
    spark: SparkSession, landing_dir: str, target: StreamTarget
) -> StreamJob:
    """Append deduplicated CSV records to ``records`` and incomplete rows to ``dropped_lines``.

    Deduplication uses the target table, since a state store would hold a second copy of every
    record. Each micro-batch is compared with the stored partitions for its dates. This also makes
    retries idempotent: rows written by an earlier attempt are dropped as duplicates.

    Spark's file source skips hidden files, so each micro-batch lists them separately, reads the
    new ones and tracks them in ``hidden_files``.
    """
    records_table = target.table(spark, "records", CORE_SCHEMA, day_partition())
    dropped_table = target.table(
        spark, "dropped_lines", f"path string, {CORE_SCHEMA}", col("batch")
    )
    hidden_files_table = target.table(spark, "hidden_files", "path string")
    is_complete = has_key() & non_empty("model")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if hidden_files_table.manifest().notes.get("batch") == batch_id:
            return
        hidden_files = list_files(spark, landing_dir).filter(
            is_csv(col("path")) & is_hidden(col("path"))
        )
        new_files = checkpoint(
            hidden_files.join(hidden_files_table.read(), "path", "left_anti")
        )
        if has_new_hidden_files := not new_files.isEmpty():
            batch_df = batch_df.union(
                parse_core_rows(scan_listed(new_files, landing_dir))
            )
        with scratch_folder(spark) as scratch_dir:
            if not (
                staged_df := checkpoint_to_parquet(batch_df, scratch_dir)
            ).isEmpty():
                complete_df = staged_df.filter(is_complete).select(*CORE_COLUMNS)
                records_table.append(
                    complete_df.subtract(
                        records_table.read(records_table.rows_per_part(complete_df))
                    )
                )
                incomplete_df = staged_df.filter(~is_complete).withColumn(
                    "batch", lit(batch_id)
                )
                dropped_table.replace(incomplete_df, [str(batch_id)])
        if has_new_hidden_files:
            hidden_files_table.append(new_files, batch=batch_id)

    # The heartbeat adds no rows but always advances its offset, so a micro-batch is triggered
    # even when only hidden files have arrived.
    heartbeat = spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1, numPartitions=1
    )
    stream_df = parse_core_rows(stream_lines(spark, landing_dir))
    stream_df = stream_df.unionByName(
        heartbeat.filter(col("value") < 0).select(), allowMissingColumns=True
    )
    return StreamJob(
        [target.each_batch(stream_df, "records", process_batch)], records_table.read
    )


def start_revision_feed(revisions: DataFrame, target: StreamTarget) -> StreamJob:
    """Maintain the latest revision per drive-day in ``standing_revisions``, including deletes.

    The streaming query is stateless. New revisions are appended to ``revision_log``, and the
    affected day partitions are recomputed from that log. Revisions that cannot be applied go to
    ``rejected_revisions``.
    """
    spark = revisions.sparkSession
    latest_schema = f"{VERSION_SCHEMA}, revisions bigint"
    log_table = target.table(spark, "revision_log", VERSION_SCHEMA, day_partition())
    latest_table = target.table(
        spark, "standing_revisions", latest_schema, day_partition()
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        batch_df = checkpoint(batch_df.distinct())
        log_table.append(
            batch_df.join(
                log_table.read(log_table.rows_per_part(batch_df)),
                "revision_id",
                "left_anti",
            )
        )
        stale_partitions = log_table.changed_since(
            latest_table.manifest().notes.get("log_version", 0)
        )
        latest_df = (
            log_table.read(stale_partitions)
            .groupBy(*KEY)
            .agg(latest_version().alias("newest"), count("*").alias("revisions"))
            .select(*KEY, "newest.*", "revisions")
        )
        latest_table.replace(
            latest_df, stale_partitions, log_version=log_table.manifest().version
        )

    return StreamJob(
        [
            target.each_batch(
                revision_versions(revisions), "standing_revisions", process_batch
            ),
            target.set_aside(revisions.filter(~is_applicable()), "rejected_revisions"),
        ],
        lambda: latest_table.read().select(
            *KEY, "revision_id", "deleted", *VALUES, "revisions"
        ),
    )


@query
def stream_file_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest daily files as they arrive, deduplicating records even across redelivered files."""
    target = StreamTarget(output or new_folder(spark, "file-ingest"))
    with restored_tree(spark, data_dir) as landing_dir, one_listing_task_per_core(
        spark
    ):
        return start_file_ingest(spark, landing_dir, target).finish()


@query
def stream_apply_revisions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the latest revision per drive-day, so a stale update never undoes a delete."""
    target = StreamTarget(output or new_folder(spark, "revision-feed"))
    return start_revision_feed(
        stream_table(spark, data_dir, REVISIONS), target
    ).finish()
