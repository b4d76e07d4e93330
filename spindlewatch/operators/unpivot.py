"""Unpivot the sparse SMART columns from wide to long format."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

# Whole-stage codegen applies only to narrow scans; a 186-column scan runs several times slower.
# With columnar files, column pruning limits each scan to its own columns, so none is read twice.
_COLUMNS_PER_SCAN = 48


def unpivot_readings(
    df: DataFrame,
    reading_exprs: Mapping[int, str],
    label_col: str,
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per non-null value with ``keep_cols``, ``label_col`` and a bigint ``reading``.

    ``reading_exprs`` maps each integer label to a SQL expression, usually just a column name.
    """
    labels = list(reading_exprs)
    scans = []
    for start in range(0, len(labels), _COLUMNS_PER_SCAN):
        scan_labels = labels[start : start + _COLUMNS_PER_SCAN]
        values_sql = ", ".join(
            f"CAST({reading_exprs[key]} AS bigint)" for key in scan_labels
        )
        labels_sql = ", ".join(map(str, scan_labels))
        scans.append(
            df.selectExpr(
                *keep_cols, f"posexplode(array({values_sql})) AS (_place, reading)"
            )
            .filter("reading IS NOT NULL")
            .selectExpr(
                *keep_cols, f"array({labels_sql})[_place] AS {label_col}", "reading"
            )
        )
    return reduce(DataFrame.union, scans)
