"""Test how compaction distributes a table's rows across tasks."""

from collections import Counter

from pyspark.sql.functions import col

from spindlewatch.plans.ingest.compaction import compact, store_deliveries


def test_each_task_writes_one_evenly_sized_file_despite_duplicates(spark, tmp_path):
    duplicates_df = spark.range(6000).selectExpr(
        "concat('2025-0', id % 6 + 1, '-01') AS date",
        "TIMESTAMP_NTZ '2025-08-01' AS delivered_at",
    )
    store_deliveries(duplicates_df, str(tmp_path))
    compacted_df = compact(spark, str(tmp_path), rows_per_file=250)
    row_counts = dict(
        compacted_df.groupBy(col("_metadata.file_path")).count().collect()
    )
    files_per_task = Counter(
        path.rpartition("/")[2].split("-")[1] for path in row_counts
    )
    assert list(files_per_task.values()) == [1] * 24
    assert sum(row_counts.values()) == 6000 and max(row_counts.values()) < 320
