"""Check that queries return the same columns and rows as their reference SQL run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from spindlewatch.catalog import get_queries, load_reference_sql
from tests.comparison import assert_matches_sql, raise_first_error

QUERIES_WITH_REFERENCE_SQL = {
    name: query for name, query in get_queries().items() if load_reference_sql(query)
}

# Queries that switch to a different plan when an intermediate table is large.
SIZE_DEPENDENT_QUERIES = [
    "afr_by_period_table",
    "afr_quarter_change",
    "dedupe_snapshots",
    "drive_wear_rank",
    "failure_rate_report",
    "ingest_with_quarantine",
    "merge_revisions",
    "replacement_policy_backtest",
    "reporting_gaps",
    "slot_replacements",
    "smart_distribution_shift",
    "smart_prefailure_trend",
    "temperature_outliers",
    "vault_exchange_groups",
]


def compare(spark, name, folder):
    query = QUERIES_WITH_REFERENCE_SQL[name]
    assert_matches_sql(query(spark, folder), load_reference_sql(query), folder)


@pytest.fixture(scope="module")
def comparisons(request, spark, folders):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (name, dataset): pool.submit(compare, spark.newSession(), name, folder)
        for name in query_names
        for dataset, folder in folders.items()
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(name, comparisons, folders):
    raise_first_error({dataset: comparisons[name, dataset] for dataset in folders})


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_large_input_plan_matches_reference_sql(name, spark_at_scale, folders):
    compare(spark_at_scale, name, folders["odd"])
