"""Per-model drift in SMART readings between two periods, using the Kolmogorov-Smirnov statistic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, try_divide, when

from spindlewatch.catalog import query
from spindlewatch.functions.dates import EARLIER_QUARTER, LATER_QUARTER, Period
from spindlewatch.operators.cleaning import with_valid_day, filter_has_model
from spindlewatch.operators.lookup import join_lookup
from spindlewatch.operators.ranking import with_running_totals
from spindlewatch.operators.unpivot import unpivot_readings
from spindlewatch.schema import raw_attributes, raw_column
from spindlewatch.sources.tables import read_snapshots
from spindlewatch.workspace import checkpoint

_GROUP = ["model", "attribute"]


def distribution_shifts(
    snapshots: DataFrame,
    before: Period = EARLIER_QUARTER,
    after: Period = LATER_QUARTER,
) -> DataFrame:
    """Compute the signed KS statistic and the reading where it occurs, per model and attribute.

    The periods must not overlap. Readings are counted by value first, and CDF differences are
    compared as scaled integers so that rounding cannot break a tie.
    """
    dated = with_valid_day(filter_has_model(snapshots)).withColumn(
        "early", before.holds(col("day"))
    )
    dated = dated.filter(col("early") | after.holds(col("day")))
    columns = {
        attribute: raw_column(attribute)
        for attribute in raw_attributes(snapshots.columns)
    }
    counts = checkpoint(
        unpivot_readings(dated, columns, "attribute", ["model", "early"])
        .groupBy(*_GROUP, "reading")
        .agg(count_if("early").alias("before"), count_if(~col("early")).alias("after"))
    )
    sample_sizes = counts.groupBy(*_GROUP).agg(
        F.sum("before").alias("readings_before"), F.sum("after").alias("readings_after")
    )
    cumulative = with_running_totals(counts, ["reading"], ["before", "after"], _GROUP)

    n_before, n_after = (
        col(name).cast("decimal(18)") for name in sample_sizes.columns[2:]
    )
    cdf_diff = col("before") * n_after - col("after") * n_before
    sort_key = struct(
        (-F.abs(cdf_diff)).alias("narrowness"), "reading", cdf_diff.alias("gap")
    )
    scale = (n_before * n_after).cast("double")
    return (
        join_lookup(cumulative, sample_sizes, _GROUP)
        .groupBy(*sample_sizes.columns)
        .agg(F.min(when(scale > 0, sort_key)).alias("widest"))
        .select(
            *sample_sizes.columns,
            col("widest.reading").alias("at_reading"),
            try_divide(col("widest.gap").cast("double"), scale).alias("shift"),
        )
    )


@query
def smart_distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the size and direction of each model's SMART drift between the studied quarters."""
    return distribution_shifts(read_snapshots(spark, data_dir))
