"""Failure rates by family, manufacturer, age, temperature, capacity and combined dimensions.

Each breakdown first aggregates the rows into counts. Subtotals and comparisons use those counts,
so their windows hold one row per model rather than one per drive-day.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    desc,
    explode_outer,
    floor,
    left,
    length,
    lit,
    nullif,
    struct,
    try_divide,
    upper,
    when,
)

from spindlewatch.catalog import query
from spindlewatch.functions.dates import quarter_label
from spindlewatch.functions.manufacturers import UNCLASSIFIED, manufacturer_of
from spindlewatch.functions.numbers import (
    BYTES_PER_TB,
    HOURS_PER_YEAR,
    WIDE_INTEGER,
    floor_div,
    valid_temperature,
)
from spindlewatch.functions.rates import (
    DAYS_PER_YEAR,
    SCALED_REPORT_SUPPORT,
    MinimumSupport,
    annualized_rate,
    failed,
    pooled_rate,
)
from spindlewatch.functions.text import UNKNOWN, non_empty, coalesce_text
from spindlewatch.operators.cleaning import filter_has_model
from spindlewatch.operators.drives import aggregate_drive_days, drive_history_window
from spindlewatch.operators.totals import (
    roll_up_totals,
    count_daily_exposure,
    count_exposure,
    checkpoint_totals,
    with_failure_rate,
)
from spindlewatch.schema import POWER_ON_HOURS
from spindlewatch.sources.tables import PREFIX_RULES, read_snapshots, read_table
from spindlewatch.workspace import checkpoint


def classify_by_rules(models: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the ``rule_no`` and ``family`` of the first matching prefix rule to each model.

    Each model is exploded into one prefix per distinct rule length, which turns prefix matching
    into an equi-join regardless of the number of rules.
    """
    prefixes = rules.filter(non_empty("prefix")).select(
        upper("prefix").alias("prefix"), struct("rule_no", "family").alias("rule")
    )
    prefix_lengths = prefixes.agg(collect_set(length("prefix"))).scalar()
    first_matches = (
        models.withColumn("_lengths", prefix_lengths)
        .withColumn("_length", explode_outer("_lengths"))
        .withColumn("prefix", left(upper("model"), "_length"))
        .join(prefixes, "prefix", "left")
        .groupBy(*models.columns)
        .agg(F.min("rule").alias("rule"))
    )
    family = coalesce_text("rule.family", UNCLASSIFIED).alias("family")
    return first_matches.select(
        "model", "rule.rule_no", family, *models.drop("model").columns
    )


def rates_by_rule_family(snapshots: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute model and family failure rates, assigning families by ordered prefix rules."""
    models = classify_by_rules(
        count_exposure(filter_has_model(snapshots), "model"), rules
    )
    family_rate = pooled_rate(Window.partitionBy("family"))
    return with_failure_rate(models).withColumn("family_afr_percent", family_rate)


def rates_with_subtotals(snapshots: DataFrame) -> DataFrame:
    """Compute model, manufacturer and fleet failure rates, per calendar quarter and overall."""
    daily_totals = count_daily_exposure(
        filter_has_model(snapshots), "model"
    ).withColumns(
        {"manufacturer": manufacturer_of("model"), "quarter": quarter_label("day")}
    )
    levels = (["manufacturer", "model"], ["manufacturer"], [])
    grouping_sets = [level + period for level in levels for period in (["quarter"], [])]
    totals = roll_up_totals(
        daily_totals.groupingSets(grouping_sets, "manufacturer", "model", "quarter")
    )
    level = (
        when(col("model").isNotNull(), "model")
        .when(col("manufacturer").isNotNull(), "manufacturer")
        .otherwise("fleet")
    )
    labelled = totals.select(level.alias("level"), "*")
    return with_failure_rate(
        labelled.fillna({"manufacturer": "", "model": "", "quarter": "all"})
    )


def rates_by_age(snapshots: DataFrame) -> DataFrame:
    """Compute model and fleet failure rates per half-year band of power-on time."""
    valid_snapshots = filter_has_model(snapshots).filter(col(POWER_ON_HOURS) >= 0)
    age_band = floor_div(col(POWER_ON_HOURS), HOURS_PER_YEAR // 2).alias(
        "age_half_years"
    )
    rates = with_failure_rate(count_exposure(valid_snapshots, "model", age_band))
    return rates.withColumn(
        "fleet_afr_percent", pooled_rate(Window.partitionBy("age_half_years"))
    )


def age_adjusted_rates(snapshots: DataFrame) -> DataFrame:
    """Compute each model's age-adjusted failure rate by indirect standardization.

    ``expected_failures`` applies the fleet's age-specific rates to the model's drive-days. The
    adjusted rate is the fleet rate times observed / expected failures, or null if expected is zero.
    """
    age_rates = checkpoint(rates_by_age(snapshots))
    expected = F.sum(col("drive_days") * col("fleet_afr_percent")) / (
        DAYS_PER_YEAR * 100
    )
    models = with_failure_rate(
        roll_up_totals(age_rates.groupBy("model"), expected.alias("expected_failures"))
    )
    fleet_rate = roll_up_totals(age_rates.groupBy()).select(annualized_rate()).scalar()
    ratio = try_divide("failures", "expected_failures")
    return models.withColumn("adjusted_afr_percent", ratio * fleet_rate)


def rates_by_temperature(
    snapshots: DataFrame, lookback_days: int = 7, band_width: int = 5
) -> DataFrame:
    """Compute failure rates by band of trailing mean drive temperature.

    The current day is excluded because a failing drive's reading says little about the cause.
    """
    drive_days = aggregate_drive_days(
        snapshots,
        F.max(failed().cast("int")).alias("failure"),
        F.max(valid_temperature()).alias("temperature"),
    )
    trailing_mean = avg("temperature").over(
        drive_history_window().rangeBetween(-lookback_days, -1)
    )
    band = (floor(trailing_mean / band_width) * band_width).cast("int")
    banded_days = drive_days.withColumn("band_celsius", band).dropna(
        subset="band_celsius"
    )
    return with_failure_rate(count_exposure(banded_days, "band_celsius"))


def best_in_capacity_class(
    snapshots: DataFrame,
    limit: int = 3,
    support: MinimumSupport = SCALED_REPORT_SUPPORT,
) -> DataFrame:
    """Return the most reliable models meeting minimum support, per capacity rounded to whole TB."""
    half_terabytes = floor_div(col("capacity_bytes"), BYTES_PER_TB // 2)
    capacity_tb = floor_div(half_terabytes + 1, 2).cast("int").alias("capacity_tb")
    valid_snapshots = filter_has_model(snapshots).filter(col("capacity_bytes") > 0)
    totals = checkpoint_totals(count_exposure(valid_snapshots, capacity_tb, "model"))
    capacity_window = Window.partitionBy("capacity_tb")
    rank_window = capacity_window.orderBy("afr_percent", desc("drive_days"), "model")
    eligible = (
        with_failure_rate(totals.rows)
        .withColumn("class_afr_percent", pooled_rate(capacity_window))
        .filter(totals.well_observed(support))
    )
    row_number = F.row_number().over(rank_window).alias("list_no")
    ranked = eligible.select(
        "capacity_tb", row_number, *eligible.drop("capacity_tb").columns
    )
    return ranked.filter(col("list_no") <= limit)


def find_risky_segments(
    snapshots: DataFrame, min_failures: int = 3, min_lift: int = 2
) -> DataFrame:
    """Find segments by model, site, age and storage format that fail far more often than the fleet.

    Rows are pre-aggregated at the finest grain, so the cube only expands the aggregates.
    """
    dimensions = {
        "model": col("model"),
        "datacenter": col("datacenter"),
        "age_years": floor_div(col(POWER_ON_HOURS), HOURS_PER_YEAR),
        "legacy": col("is_legacy_format"),
    }
    base_totals = checkpoint(
        count_exposure(snapshots.withColumns(dimensions), *dimensions)
    )
    fleet_totals = roll_up_totals(base_totals.groupBy()).first()
    labelled = base_totals.withColumns(
        {
            name: coalesce_text(nullif(col(name).cast("string"), lit("")), UNKNOWN)
            for name in dimensions
        }
    )
    segments = (
        roll_up_totals(labelled.cube(*dimensions))
        .dropna("all", subset=list(dimensions))
        .fillna("")
    )
    # Cross-multiply as integers so rounding cannot drop a segment exactly at the lift threshold.
    observed = col("failures").cast(WIDE_INTEGER) * fleet_totals.drive_days
    expected = col("drive_days").cast(WIDE_INTEGER) * fleet_totals.failures
    high_risk = segments.filter(
        (col("failures") >= min_failures) & (observed >= expected * min_lift)
    )
    lift = try_divide(observed.cast("double"), expected.cast("double"))
    return with_failure_rate(high_risk).withColumn("lift", lift)


@query
def afr_by_rule_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's failure rate with its family's, using user-defined prefix rules."""
    rules = read_table(spark, data_dir, PREFIX_RULES)
    return rates_by_rule_family(read_snapshots(spark, data_dir), rules)


@query
def afr_manufacturer_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the quarterly reliability table, with manufacturer and fleet subtotals."""
    return rates_with_subtotals(read_snapshots(spark, data_dir))


@query
def afr_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute model and fleet failure rates by drive age (the bathtub curve)."""
    return rates_by_age(read_snapshots(spark, data_dir))


@query
def afr_adjusted_for_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute age-adjusted failure rates so that old and new models are comparable."""
    return age_adjusted_rates(read_snapshots(spark, data_dir))


@query
def afr_by_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute failure rates by mean drive temperature over the preceding week."""
    return rates_by_temperature(read_snapshots(spark, data_dir))


@query
def best_models_per_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the three most reliable models that meet minimum support in each capacity class."""
    return best_in_capacity_class(read_snapshots(spark, data_dir))


@query
def risky_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find segments whose failure rate is at least twice the fleet's."""
    return find_risky_segments(read_snapshots(spark, data_dir))
