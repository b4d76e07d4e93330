"""Test the ranked report's metrics at real fleet scale and its manufacturer prefix rules."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from spindlewatch.functions.manufacturers import manufacturer_of
from spindlewatch.plans.reliability.report import build_failure_report
from spindlewatch.sources.tables import create_small_dataframe
from tests.comparison import assert_rows

# Drive-days and failures per model. The first counts and their expected rates are published
# figures from a real fleet; the model names are synthetic.
FLEET = {
    "HGST common": (2_410_780, 151),
    "HGST older": (2_498_203, 227),
    "Plain fragile": (50_331, 9),
    "Plain sturdy": (328_152, 0),
    "Plain rare": (49_999, 0),
    "DELLBOSS boot": (50_000, 0),
}


def test_rates_are_rounded_before_ranking_and_comparison(spark):
    model_dfs = [
        spark.range(drive_days).select(
            lit(model).alias("model"),
            lit(16 * 10**12).alias("capacity_bytes"),
            (col("id") < failures).cast("int").alias("failure"),
        )
        for model, (drive_days, failures) in FLEET.items()
    ]
    report = build_failure_report(reduce(DataFrame.union, model_dfs))
    assert report.totals.drive_days == sum(
        drive_days for drive_days, _ in FLEET.values()
    )
    metrics = [
        "afr_percent",
        "afr_rank",
        "mfr_afr_percent",
        "share_of_mfr_fleet",
        "afr_vs_mfr_avg",
    ]
    expected = [
        ("Plain fragile", 6.5268, 1, 0.7667, 0.1175, 5.7601),
        ("HGST older", 3.3166, 2, 2.8106, 0.5089, 0.506),
        ("HGST common", 2.2862, 3, 2.8106, 0.4911, -0.5244),
        ("Plain sturdy", 0.0, 4, 0.7667, 0.7658, -0.7667),
        ("DELLBOSS boot", 0.0, 4, 0.0, 1.0, 0.0),
    ]
    assert_rows(report.models.select("model", *metrics), expected)
    assert {row.avg_capacity_bytes for row in report.models.collect()} == {16e12}


def test_manufacturer_uses_first_case_insensitive_prefix_match(spark):
    rules = [("ab", "First"), ("ABC", "Longer"), ("%", "Literal")]
    expected = [("ABC1", "First"), ("aB", "First"), (" AB", "Other"), ("%1", "Literal")]
    models_df = create_small_dataframe(
        spark, [row[:1] for row in expected], "model string"
    )
    assert_rows(models_df.select("model", manufacturer_of("model", rules)), expected)
