"""Drive selection: wear ranking and stratified sampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, pmod, xxhash64

from spindlewatch.catalog import query
from spindlewatch.functions.numbers import floor_div
from spindlewatch.operators.cleaning import filter_has_serial
from spindlewatch.operators.drives import summarize_drives
from spindlewatch.operators.lookup import join_lookup
from spindlewatch.operators.ranking import with_rank, with_exclusive_running_total
from spindlewatch.schema import REALLOCATED_SECTORS
from spindlewatch.sinks.tables import write_table
from spindlewatch.sources.tables import read_snapshots
from spindlewatch.workspace import checkpoint, new_folder


def rank_by_wear(snapshots: DataFrame) -> DataFrame:
    """Rank every drive by reallocated sectors, across the fleet and within its model.

    Most drives tie at zero. To avoid skewing them all into one task, ranks are computed on the
    counts per reading and joined back.
    """
    drives = checkpoint(
        summarize_drives(
            filter_has_serial(snapshots), reallocated=(F.max, REALLOCATED_SECTORS)
        ).dropna()
    )
    sort_order = [desc("reallocated")]
    counts = drives.groupBy("model", "reallocated").count()
    counts = with_exclusive_running_total(counts, sort_order, "count", "worse_in_fleet")
    counts = with_exclusive_running_total(
        counts, sort_order, "count", "worse_in_model", within=["model"]
    )
    return join_lookup(drives, counts, ["model", "reallocated"]).select(
        *drives.columns,
        (col("worse_in_fleet") + 1).alias("fleet_rank"),
        (col("worse_in_model") + 1).alias("model_rank"),
    )


def sample_drives(snapshots: DataFrame, interval: int = 10, seed: int = 0) -> DataFrame:
    """Sample one in every ``interval`` drives of each model, rounded up, with equal probability.

    Sampling is systematic: a model's drives are sorted by history length and selected at even steps
    from a hashed offset. Short and long histories are thus represented proportionally, so totals
    estimated from the sample have far lower variance than with independent draws.
    """
    drives = summarize_drives(filter_has_serial(snapshots), drive_days=(F.sum, lit(1)))
    sort_order = ["drive_days", xxhash64("serial_number", lit(seed)), "serial_number"]
    ranked = with_rank(drives, sort_order, "place", within=["model"])
    stratum_size = col("drives")
    quota = col("quota")
    quotas = ranked.groupBy("model").agg(count("*").alias("drives"))
    quotas = quotas.withColumn(
        "quota", floor_div(stratum_size + (interval - 1), interval)
    )
    offset = pmod(xxhash64("model", lit(seed)), stratum_size)
    return (
        join_lookup(ranked, quotas, ["model"])
        .filter((col("place") * quota + offset) % stratum_size < quota)
        .select(
            "serial_number",
            "model",
            "drive_days",
            "drives",
            (stratum_size / quota).alias("weight"),
        )
    )


def run_sampling(
    snapshots: DataFrame, output: str, interval: int = 10, seed: int = 0
) -> DataFrame:
    """Write the sampled drives' rows and weights to ``output/sample``; return a per-model summary."""
    sampled_drives = checkpoint(sample_drives(snapshots, interval, seed))
    weights = sampled_drives.select("serial_number", "weight")
    write_table(
        join_lookup(filter_has_serial(snapshots), weights, ["serial_number"]),
        output,
        "sample",
    )
    weight = F.max("weight")
    return sampled_drives.groupBy("model", "drives").agg(
        count("*").alias("sampled_drives"),
        weight.alias("weight"),
        (F.sum("drive_days") * weight).alias("estimated_drive_days"),
    )


@query
def drive_wear_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank drives for replacement by reallocated sectors, across the fleet and within each model."""
    return rank_by_wear(read_snapshots(spark, data_dir))


@query
def sample_drive_histories(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sample a reproducible 10% of each model's drives with full histories, for smaller-scale tools."""
    return run_sampling(
        read_snapshots(spark, data_dir), output or new_folder(spark, "sample")
    )
