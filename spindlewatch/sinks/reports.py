"""Human-readable CSV reports with a header row, overwritten on every run."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from spindlewatch.operators.ranking import Order
from spindlewatch.sources.day_files import CSV_DIALECT

# Spark trims whitespace on write by default, which would merge distinct model names.
CSV_WRITE_OPTIONS = {
    **CSV_DIALECT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_report(df: DataFrame, output: str, name: str, order_by: Order = ()) -> None:
    """Write aggregated results, optionally sorted, as a single CSV file under ``output/name``."""
    df = df.coalesce(1)
    df = df.sortWithinPartitions(*order_by) if order_by else df
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(f"{output}/{name}")


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
