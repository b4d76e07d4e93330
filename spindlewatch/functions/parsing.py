"""Strict parsing of strings into typed values. Malformed values become null.

Spark's built-in casts are more lenient (they trim whitespace and accept ``2025-7-1`` or ``yes``),
so each cast is guarded by a format check.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regular expressions for the formats that these types accept.
_TYPE_PATTERNS = {
    "double": "[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)?",
    "boolean": "(?i:true|false)",
}

_DAY_SUFFIXES = ", ".join(f"'-{day:02}'" for day in range(1, 32))


def parse_sql(string_expr: str, sql_type: str) -> str:
    """Build SQL that casts ``string_expr`` to ``sql_type``; empty strings become null.

    This returns a SQL string because a list of two hundred such expressions reaches the JVM in one
    call, whereas Column objects would take thousands.
    """
    if sql_type == "string":
        return f"IF({string_expr} <> '', {string_expr}, NULL)"
    return f"IF({_matches_type_sql(string_expr, sql_type)}, TRY_CAST({string_expr} AS {sql_type}), NULL)"


def _matches_type_sql(expr: str, sql_type: str) -> str:
    if sql_type in ("int", "bigint"):
        # After trimming, the cast accepts only a sign and digits, so checking both ends is enough.
        return f"ascii({expr}) BETWEEN 43 AND 57 AND ascii(substr({expr}, -1)) BETWEEN 48 AND 57"
    if sql_type == "date":
        # Nearly every job runs this on every row. Checking the dash positions and letting the cast
        # validate the rest is cheaper than a regex.
        has_year = f"instr({expr}, '-') = 5 AND {expr} > '0001'"
        return f"{has_year} AND substr({expr}, 8) IN ({_DAY_SUFFIXES})"
    return rf"{expr} <> '' AND {expr} RLIKE r'^{_TYPE_PATTERNS[sql_type]}\z'"


def parse(name: str, sql_type: str) -> Column:
    """Parse the string column ``name`` as ``sql_type``, returning null for malformed values."""
    return F.expr(parse_sql(quoted(name), sql_type))


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"
