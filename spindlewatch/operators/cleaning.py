"""The row filters that decide which snapshots a report can use."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode

from spindlewatch.functions.manufacturers import (
    MANUFACTURER_PREFIXES,
    PrefixRules,
    manufacturer_of,
)
from spindlewatch.functions.numbers import valid_capacity
from spindlewatch.functions.parsing import parse
from spindlewatch.functions.text import non_empty


def filter_has_model(snapshots: DataFrame) -> DataFrame:
    """Rows that name a model. Names are taken as written, never trimmed or folded."""
    return snapshots.filter(non_empty("model"))


def filter_has_serial(snapshots: DataFrame) -> DataFrame:
    """Rows that name a drive."""
    return snapshots.filter(non_empty("serial_number"))


def has_valid_date() -> Column:
    """The condition of :func:`with_day` alone, which is cheaper where whole wide rows are kept."""
    return parse("date", "date").isNotNull()


def with_valid_day(snapshots: DataFrame) -> DataFrame:
    """Rows whose date is a real one written exactly yyyy-MM-dd, parsed into ``day``."""
    # Coming out of a generator, the parse is not copied into every filter on the day.
    day = explode(array(parse("date", "date")))
    return snapshots.withColumn("day", day).filter(col("day").isNotNull())


def with_valid_drive_and_day(snapshots: DataFrame) -> DataFrame:
    """Rows that can be placed in a drive's history."""
    return with_valid_day(filter_has_serial(snapshots))


def clean(
    snapshots: DataFrame, rules: PrefixRules = MANUFACTURER_PREFIXES
) -> DataFrame:
    """The rows that reports share: model required, manufacturer derived, bad capacity removed."""
    return filter_has_model(snapshots).select(
        "date",
        "model",
        manufacturer_of("model", rules).alias("manufacturer"),
        valid_capacity().alias("capacity_bytes"),
        "failure",
    )
