"""Test correlations computed from merged per-block moments against the standard library."""

import random
from itertools import combinations
from statistics import StatisticsError, correlation

from spindlewatch.plans.smart.columns import correlations
from spindlewatch.sources.tables import create_small_dataframe
from tests.comparison import assert_rows


def reference_correlation(
    rows: list[tuple], i: int, j: int
) -> tuple[int, float | None]:
    pairs = [(row[i], row[j]) for row in rows if None not in (row[i], row[j])]
    try:
        return len(pairs), correlation([a for a, _ in pairs], [b for _, b in pairs])
    except StatisticsError:
        return len(pairs), None


def test_merged_moments_handle_large_constant_and_null_values(spark):
    rng = random.Random(3)
    rows = [
        (10**12 + 1000 * n, rng.choice([None, n + rng.randrange(90)]), 7, None)
        for n in range(400)
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    df = create_small_dataframe(
        session, rows, "a bigint, b int, c int, d int"
    ).repartitionByRange(3, "a")
    expected = [
        (a, b, *reference_correlation(rows, i, j))
        for (i, a), (j, b) in combinations(enumerate("abcd"), 2)
    ]
    assert_rows(correlations(df, df.columns), expected, tolerance=1e-8)
