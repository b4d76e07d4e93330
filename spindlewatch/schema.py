"""Column names and types for drive snapshots. One snapshot row is one drive-day."""

import re
from collections.abc import Iterable

# The leading columns of every day file, in file order.
CORE_TYPES = {
    "date": "string",
    "serial_number": "string",
    "model": "string",
    "capacity_bytes": "bigint",
    "failure": "int",
}
CORE_COLUMNS = tuple(CORE_TYPES)
CORE_SCHEMA = ", ".join(f"{name} {sql_type}" for name, sql_type in CORE_TYPES.items())

# Columns describing a drive's physical location.
LOCATION_TYPES = {
    "datacenter": "string",
    "cluster_id": "bigint",
    "vault_id": "bigint",
    "pod_id": "bigint",
    "pod_slot_num": "int",
    "is_legacy_format": "boolean",
}
SLOT_COLUMNS = ("vault_id", "pod_id", "pod_slot_num")

REALLOCATED_SECTORS = "smart_5_raw"
POWER_ON_HOURS = "smart_9_raw"
TEMPERATURE = "smart_194_raw"
BLOCKS_WRITTEN = "smart_241_raw"

# SMART counters that stay at zero in a healthy drive: reallocated sectors, uncorrectable errors,
# command timeouts, pending sectors and offline uncorrectable sectors.
WARNING_ATTRIBUTES = (5, 187, 188, 197, 198)

# The subset that indicates media errors. Command timeouts can have other causes.
MEDIA_ATTRIBUTES = (5, 187, 197, 198)

_SMART_COLUMN = re.compile(r"smart_([0-9]+)_(normalized|raw)")


def raw_column(attribute: int) -> str:
    """Return the column name for a SMART attribute's raw reading."""
    return f"smart_{attribute}_raw"


def raw_attributes(columns: Iterable[str]) -> list[int]:
    """Return the IDs of the SMART attributes that have a raw column in ``columns``."""
    matches = map(_SMART_COLUMN.fullmatch, columns)
    return [int(match[1]) for match in matches if match and match[2] == "raw"]


def column_type(name: str) -> str:
    """Return a day-file column's SQL type. SMART columns match by pattern to support new ones."""
    if match := _SMART_COLUMN.fullmatch(name):
        return "bigint" if match[2] == "raw" else "int"
    return CORE_TYPES.get(name) or LOCATION_TYPES.get(name, "string")
