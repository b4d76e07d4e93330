"""Check that deduplication reads pass-through columns only once."""

from pyspark.sql.functions import expr, lit, udf

from spindlewatch.plans.ingest.dedupe import run_dedupe


def test_full_rows_are_read_once(spark, tmp_path):
    read_count = spark.sparkContext.accumulator(0)

    def track_read(value):
        read_count.add(1)
        return value

    snapshots_df = spark.range(100).select(
        expr("IF(id < 98, concat('S', id % 90), NULL) AS serial_number"),
        lit("2025-07-01").alias("date"),
        lit("M").alias("model"),
        lit(1).alias("capacity_bytes"),
        lit(0).alias("failure"),
        expr("TIMESTAMP_NTZ '2025-07-02' AS delivered_at"),
        udf(track_read, "bigint")("id").alias("smart_5_raw"),
    )
    deduped = (
        run_dedupe(snapshots_df, str(tmp_path))
        .select("smart_5_raw", "versions")
        .collect()
    )
    assert sorted(deduped) == [(row_id, 1 + (row_id >= 90)) for row_id in range(8, 98)]
    assert spark.read.parquet(f"{tmp_path}/unusable").count() == 2
    assert {path.name for path in tmp_path.iterdir()} == {"snapshots", "unusable"}
    assert read_count.value == 100
