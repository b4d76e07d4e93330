"""Manufacturer lookup by drive model prefix."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, upper, when

PrefixRules = Sequence[tuple[str, str]]

UNCLASSIFIED = "Other"

# Model-name prefixes and the manufacturers that use them.
MANUFACTURER_PREFIXES: PrefixRules = (
    ("ST", "Seagate"),
    ("WDC", "WDC"),
    ("HGST", "HGST"),
    ("TOSHIBA", "Toshiba"),
    ("SAMSUNG", "Samsung"),
    ("HITACHI", "Hitachi"),
    ("MICRON", "Micron"),
    ("CT", "Crucial"),
    ("DELLBOSS", "Dell"),
)


def manufacturer_of(
    model: Column | str, rules: PrefixRules = MANUFACTURER_PREFIXES
) -> Column:
    """Return the manufacturer for the first matching prefix (case-insensitive), or ``Other``."""
    upper_model = upper(model)
    labels = [
        when(upper_model.startswith(prefix.upper()), label) for prefix, label in rules
    ]
    return coalesce(*labels, lit(UNCLASSIFIED))
