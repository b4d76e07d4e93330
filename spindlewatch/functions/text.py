"""String helpers for empty values, line endings, header names and CSV fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    left,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring_index,
    transform,
    trim,
    upper,
    when,
)

UNKNOWN = "unknown"

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?)?+[^,]*+'
_ENCLOSING_QUOTES = rf'^"({_QUOTED_TEXT})"?'


def non_empty(col_name: str) -> Column:
    """Check that a column is neither null nor empty; whitespace is non-empty. Never returns null."""
    return col(col_name).isNotNull() & (col(col_name) != "")


def null_if_empty(col_name: str) -> Column:
    """Convert empty strings to null so that aggregates skip them."""
    return when(col(col_name) != "", col(col_name))


def coalesce_text(value: Column | str, fallback: str) -> Column:
    """Return ``value``, or ``fallback`` if it is null."""
    return coalesce(value, lit(fallback))


def normalized_name(col_name: str) -> Column:
    """Uppercase and trim a name, collapsing runs of spaces, tabs and NBSPs into a single space."""
    return upper(trim(regexp_replace(col_name, r"[ \t\x{00A0}]+", " ")))


def is_blank(line: Column) -> Column:
    """Check whether a line is empty apart from its line ending."""
    return line.isin("", "\r")


def strip_line_ending(line: Column) -> Column:
    """Strip the trailing carriage return left by a CRLF line ending."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def header_text(line: Column) -> Column:
    """Strip the byte-order mark and line ending from a header line."""
    return regexp_replace(line, r"^\x{FEFF}|\r\z", "")


def split_leading_fields(line: Column, num_fields: int) -> Column:
    """Return the first ``num_fields`` comma-separated fields, treating quotes as literal text.

    The line is truncated first to avoid scanning the hundreds of remaining fields.
    """
    return split(substring_index(line, ",", num_fields), ",")


def leading_fields_text(line: Column, num_fields: int) -> Column:
    """Truncate a CSV line after its first ``num_fields`` fields."""
    plain_prefix = substring_index(line, ",", num_fields)
    quote_aware_prefix = regexp_extract(
        line, f"^{_FIELD}(?:,{_FIELD}){{0,{num_fields - 1}}}", 0
    )
    return when(plain_prefix.contains('"'), quote_aware_prefix).otherwise(plain_prefix)


def csv_fields(line: Column) -> Column:
    """Parse a CSV line into an array of all its fields.

    Inside double quotes, commas are literal and a doubled quote is an escaped quote. An unclosed
    quote extends to the end of the line. Lines without quotes use a plain split.
    """
    raw_fields = regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD})"), 1)
    unquoted_fields = transform(raw_fields, _unquote)
    return when(line.contains('"'), unquoted_fields).otherwise(split(line, ","))


def csv_field(line: Column, index: int) -> Column:
    """Extract one of the :func:`csv_fields` by zero-based index; empty if out of range."""
    return _unquote(regexp_extract(line, f"^(?:{_FIELD},){{{index}}}({_FIELD})", 1))


def _unquote(field: Column) -> Column:
    unescaped = replace(
        regexp_extract(field, _ENCLOSING_QUOTES, 1), lit('""'), lit('"')
    )
    suffix = regexp_replace(field, _ENCLOSING_QUOTES, "")
    return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)
