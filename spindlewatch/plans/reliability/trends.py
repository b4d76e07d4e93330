"""Failure rate trends. Windows run over daily aggregates, so the date range bounds their size."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    log,
    sequence,
    struct,
    try_divide,
    unix_date,
    when,
    year,
)

from spindlewatch.catalog import query
from spindlewatch.functions.dates import EARLIER_QUARTER, LATER_QUARTER, Period
from spindlewatch.functions.day_sets import WORD_BITS, set_bit_positions, bit_mask
from spindlewatch.functions.numbers import floor_div
from spindlewatch.functions.rates import (
    SCALED_REPORT_SUPPORT,
    MinimumSupport,
    annualized_rate,
    pooled_rate,
)
from spindlewatch.operators.cleaning import filter_has_model, filter_has_serial
from spindlewatch.operators.lookup import join_lookup
from spindlewatch.operators.ranking import with_rank
from spindlewatch.operators.totals import (
    roll_up_totals,
    count_daily_exposure,
    with_failure_rate,
)
from spindlewatch.sources.tables import REPORT_PERIODS, read_snapshots, read_table
from spindlewatch.workspace import checkpoint

_FIRST_YEAR, _LAST_YEAR = 1, 9999

# Scores within this tolerance are treated as ties, to allow for floating-point error.
_SCORE_TOLERANCE = 1e-9


def rates_by_period(snapshots: DataFrame, periods: DataFrame) -> DataFrame:
    """Compute the fleet's failure rate and drive count for each period. Periods may overlap.

    Periods are joined to distinct days only, so snapshot rows are not duplicated per period.
    """
    periods = with_rank(periods, ["period_name"], "period_no")
    period_days = checkpoint(_days_by_period(count_daily_exposure(snapshots), periods))
    counts = (
        periods.join(
            roll_up_totals(period_days.groupBy("period_no")), "period_no", "left"
        )
        .join(_drives_by_period(snapshots, period_days), "period_no", "left")
        .select("period_name", "drive_days", "drives", "failures")
    )
    return with_failure_rate(counts.fillna(0))


def _days_by_period(daily_totals: DataFrame, periods: DataFrame) -> DataFrame:
    """Range-join days to periods using an equi-join on year. A null bound is open-ended."""
    first_date = col("first_date")
    last_date = col("last_date")
    day = col("day")
    years = sequence(
        greatest(year(first_date), lit(_FIRST_YEAR)),
        least(year(last_date), lit(_LAST_YEAR)),
    )
    return (
        daily_totals.withColumn("year", year(day))
        .join(periods.withColumn("year", explode(years)), "year")
        .filter(day.between(coalesce(first_date, day), coalesce(last_date, day)))
        .select("period_no", "day", "drive_days", "failures")
    )


def _drives_by_period(snapshots: DataFrame, period_days: DataFrame) -> DataFrame:
    """Count exact distinct drives per period, using per-drive bitmasks of 64 periods per row."""
    period_no = col("period_no")
    date = col("day").cast("string").alias("date")
    period_masks = period_days.groupBy(
        date, floor_div(period_no, WORD_BITS).alias("word")
    ).agg(bit_or(bit_mask(period_no % WORD_BITS)).alias("periods"))
    drive_dates = filter_has_serial(snapshots).select("serial_number", "date")
    return (
        join_lookup(drive_dates, period_masks, ["date"])
        .groupBy("serial_number", "word")
        .agg(bit_or("periods").alias("periods"))
        .groupBy("word", "periods")
        .agg(count("*").alias("drives"))
        .withColumn("bit", explode(set_bit_positions("periods")))
        .groupBy((col("word") * WORD_BITS + col("bit")).alias("period_no"))
        .agg(F.sum("drives").alias("drives"))
    )


def _daily_totals(snapshots: DataFrame) -> DataFrame:
    return count_daily_exposure(filter_has_model(snapshots), "model")


def compare_periods(
    snapshots: DataFrame,
    before: Period = EARLIER_QUARTER,
    after: Period = LATER_QUARTER,
    support: MinimumSupport = SCALED_REPORT_SUPPORT,
) -> DataFrame:
    """Compare model failure rates in two disjoint periods, ranking those with enough support."""
    date, day = col("date"), col("day")
    side = when(before.holds(day), "before").when(after.holds(day), "after")
    daily = _daily_totals(
        snapshots.filter(before.holds_text(date) | after.holds_text(date))
    )
    totals = checkpoint(
        with_failure_rate(roll_up_totals(daily.groupBy("model", side.alias("side"))))
    )
    fleet_days = dict(totals.groupBy("side").sum("drive_days").collect())
    min_days = when(
        col("side") == "before", support.bound(fleet_days.get("before", 0))
    ).otherwise(support.bound(fleet_days.get("after", 0)))
    flagged = totals.withColumn("observed", col("drive_days") >= min_days)
    ranked = with_rank(
        flagged, [desc("afr_percent")], "rank", within=["side", "observed"]
    )
    pivoted = (
        ranked.groupBy("model")
        .pivot("side", ["before", "after"])
        .agg(
            F.max("drive_days").alias("drive_days"),
            F.max("afr_percent").alias("afr"),
            F.max(when(col("observed"), col("rank").cast("int"))).alias("rank"),
        )
    )
    return pivoted.select(
        "model",
        coalesce("before_drive_days", lit(0)).alias("drive_days_before"),
        coalesce("after_drive_days", lit(0)).alias("drive_days_after"),
        col("before_afr").alias("afr_before"),
        col("after_afr").alias("afr_after"),
        (col("after_afr") - col("before_afr")).alias("afr_change"),
        col("before_rank").alias("rank_before"),
        col("after_rank").alias("rank_after"),
    )


def rolling_rates(snapshots: DataFrame, window_days: int = 30) -> DataFrame:
    """Compute rolling (by calendar day) and cumulative failure rates per model and day."""
    cumulative_window = Window.partitionBy("model").orderBy(unix_date("day"))
    rolling_window = cumulative_window.rangeBetween(1 - window_days, Window.currentRow)
    return _daily_totals(snapshots).select(
        "model",
        "day",
        F.sum("drive_days").over(rolling_window).alias(f"drive_days_{window_days}d"),
        F.sum("failures").over(rolling_window).alias(f"failures_{window_days}d"),
        pooled_rate(rolling_window).alias(f"afr_{window_days}d"),
        pooled_rate(cumulative_window).alias("afr_to_date"),
    )


def find_change_points(snapshots: DataFrame) -> DataFrame:
    """Find the day that best splits each model's history into two Poisson rates.

    ``score`` is the likelihood-ratio statistic of the two-rate fit against a single rate.
    """
    model_window = Window.partitionBy("model")
    preceding_window = model_window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = _daily_totals(snapshots).select(
        "model",
        "day",
        F.sum("drive_days").over(preceding_window).alias("days_before"),
        F.sum("failures").over(preceding_window).alias("failures_before"),
        F.sum("drive_days").over(model_window).alias("all_days"),
        F.sum("failures").over(model_window).alias("all_failures"),
    )
    before = (col("failures_before"), col("days_before"))
    after = (col("all_failures") - before[0], col("all_days") - before[1])

    def log_likelihood_ratio(failures: Column, drive_days: Column) -> Column:
        expected = drive_days * (col("all_failures") / col("all_days"))
        log_ratio = log(try_divide(failures, expected))
        return when(failures > 0, failures * log_ratio).otherwise(0.0)

    scored = splits.filter((col("days_before") > 0) & (col("all_failures") > 0)).select(
        "model",
        col("day").alias("change_day"),
        (2 * (log_likelihood_ratio(*before) + log_likelihood_ratio(*after))).alias(
            "score"
        ),
        annualized_rate(*before).alias("afr_before"),
        annualized_rate(*after).alias("afr_after"),
    )
    return (
        scored.withColumn("best", F.max("score").over(model_window))
        .filter(col("score") >= col("best") - _SCORE_TOLERANCE)
        .groupBy("model")
        .agg(F.min(struct(*scored.drop("model").columns)).alias("earliest"))
        .select("model", "earliest.*")
    )


@query
def afr_by_period_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fleet's failure rate for user-defined reporting periods, which may overlap."""
    periods = read_table(spark, data_dir, REPORT_PERIODS)
    return rates_by_period(read_snapshots(spark, data_dir), periods)


@query
def afr_quarter_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's failure rate and rank between the two studied quarters."""
    return compare_periods(read_snapshots(spark, data_dir))


@query
def afr_rolling_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-day rolling and cumulative failure rates per model and day."""
    return rolling_rates(read_snapshots(spark, data_dir))


@query
def afr_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most likely change point in each model's failure rate."""
    return find_change_points(read_snapshots(spark, data_dir))
