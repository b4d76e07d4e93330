"""Dict-based snapshot helpers for brute-force reference versions of the statistical queries."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from datetime import date
from functools import cache

import pyarrow.parquet as pq

from tests.made_up import SCHEMAS


@cache
def snapshot_rows(folder: str) -> list[dict]:
    """Read the snapshot rows in ``folder``, adding a parsed ``day`` (None for invalid dates)."""
    columns = [name for name, _ in SCHEMAS["drive_snapshots"]]
    rows = pq.read_table(
        f"{folder}/drive_snapshots.parquet", columns=columns
    ).to_pylist()
    return [{**row, "day": real_day(row["date"])} for row in rows]


def real_day(text: str | None) -> date | None:
    if not re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text or ""):
        return None
    try:
        return date.fromisoformat(text)
    except ValueError:
        return None


def group_rows(rows: Iterable[dict], *key_cols: str) -> dict:
    """Group rows by a single or composite key, skipping rows with a null or empty key value."""
    groups = defaultdict(list)
    for row in rows:
        key = tuple(row[name] for name in key_cols)
        if all(key):
            groups[key if len(key_cols) > 1 else key[0]].append(row)
    return dict(groups)


def failures(rows: Iterable[dict]) -> int:
    return sum(row["failure"] == 1 for row in rows)


def compute_failure_stats(rows: list[dict]) -> tuple[int, int, float]:
    """Return drive-days, failure count and annualized failure rate."""
    return len(rows), failures(rows), failures(rows) / len(rows) * 36500


def most_common_model(rows: Iterable[dict]) -> str:
    counts = Counter(row["model"] for row in rows if row["model"])
    return min(counts, key=lambda model: (-counts[model], model), default="unknown")


def readings(rows: Iterable[dict], attribute: int) -> list[int]:
    values = (row[f"smart_{attribute}_raw"] for row in rows)
    return [value for value in values if value is not None]


def log_feature_vector(rows: list[dict], attributes: Iterable[int]) -> list[float]:
    return [
        math.log1p(max([0, *readings(rows, attribute)])) for attribute in attributes
    ]


def drives_by_model(folder: str) -> dict[str, dict[str, list[dict]]]:
    """Group rows by each drive's most common model, then by serial number."""
    models = defaultdict(dict)
    for serial, rows in group_rows(snapshot_rows(folder), "serial_number").items():
        models[most_common_model(rows)][serial] = rows
    return dict(models)


def ternary_search_argmax(
    objective: Callable[[float], float], low: float, high: float
) -> float:
    """Find the argmax of a unimodal function by ternary search."""
    for _ in range(60):
        third = (high - low) / 3
        if objective(low + third) < objective(high - third):
            low += third
        else:
            high -= third
    return (low + high) / 2
