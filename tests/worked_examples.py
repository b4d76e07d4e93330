"""Small synthetic inputs for each query, with manually calculated expected results.

The rows cover each rule's edge cases: ties, nulls, duplicates, and dates on both sides of a boundary.
"""

import math
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from typing import NamedTuple

from tests.made_up import HEADER, make_line_rows, make_revision, make_snapshot

# Converts failures per drive-day to an annualized failure rate (AFR) in percent.
AFR_MULTIPLIER = 36500.0
M = "STA-1"


class Example(NamedTuple):
    """Input and expected rows. ``only`` is a SQL filter for results that are large for any input."""

    snapshots: list[dict]
    expected: list[tuple]
    tables: dict[str, list[dict]] = {}
    only: str = "true"


def day(day_number: int) -> date:
    """Convert a day number to a date. The two analyzed quarters span days 1-92 and 185-274."""
    return date(2025, 6, 30) + timedelta(day_number)


def morning_timestamp(day_number: int) -> datetime:
    return datetime.combine(day(day_number), time(3))


def on(day_number: int, serial: str | None = "A", **overrides) -> dict:
    return make_snapshot(day(day_number), serial, **overrides)


def fails(day_number: int, serial: str | None = "A", **overrides) -> dict:
    return on(day_number, serial, failure=1, **overrides)


def files(**lines_by_name: list[str]) -> dict[str, list[dict]]:
    return {
        "snapshot_lines": make_line_rows(
            {f"q/f/{name}.csv": lines for name, lines in lines_by_name.items()}
        )
    }


SLOT = {"vault_id": 1, "pod_id": 2, "pod_slot_num": 3}
MIXED_SNAPSHOTS = [
    fails(1),
    on(1),
    on(2, model=None, failure=None),
    on(2, model="", capacity_bytes=None),
]
BASE_SNAPSHOTS = [on(1), fails(1), on(2), on(3)]
REVISION_TABLES = {
    "snapshot_revisions": [
        make_revision(1, "2025-07-01", "A", revised_at=morning_timestamp(1)),
        make_revision(2, "2025-07-02", "A", "delete", revised_at=morning_timestamp(3)),
        *[make_revision(4, "2025-07-03", "A", model="N", failure=1)] * 2,
        make_revision(3, "2025-07-03", "A", "delete"),
        make_revision(5, "2025-07-03", "A", "DELETE"),
    ]
}

RATE_EXAMPLES = {
    "afr_adjusted_for_age": Example(
        [
            fails(1, smart_9_raw=4379),
            on(1, model="N", smart_9_raw=0),
            fails(1, smart_9_raw=-1),
        ]
        + [on(1, model="O", smart_9_raw=4380)] * 2,
        [
            (M, 1, 1, 0.5, AFR_MULTIPLIER, AFR_MULTIPLIER / 2),
            ("N", 1, 0, 0.5, 0.0, 0.0),
            ("O", 2, 0, 0.0, 0.0, None),
        ],
    ),
    "afr_by_age": Example(
        [
            fails(1, smart_9_raw=4379),
            on(2, smart_9_raw=4380),
            on(1, model="N", smart_9_raw=0),
        ]
        + [fails(1, smart_9_raw=-1), fails(1)],
        [
            (M, 0, 1, 1, AFR_MULTIPLIER, AFR_MULTIPLIER / 2),
            (M, 1, 1, 0, 0.0, 0.0),
            ("N", 0, 1, 0, 0.0, AFR_MULTIPLIER / 2),
        ],
    ),
    "afr_by_manufacturer": Example(
        [*MIXED_SNAPSHOTS, on(1, model="st2"), on(1, model=" ST", failure=None)],
        [("Seagate", 3, 1, 12166.6667), ("Other", 1, None, None)],
    ),
    "afr_by_model": Example(
        MIXED_SNAPSHOTS, [(M, 2, 1, AFR_MULTIPLIER / 2, 1), ("", 2, 0, 0.0, 2)]
    ),
    "afr_by_period_table": Example(
        [fails(1), on(2), on(2, None), on(3, "B"), on(1, date="2025-7-1")],
        [
            ("until", 3, 1, 1, AFR_MULTIPLIER / 3),
            ("since", 3, 2, 0, 0.0),
            ("reversed", 0, 0, 0, None),
        ],
        {
            "report_periods": [
                {"period_name": "until", "last_date": day(2)},
                {"period_name": "since", "first_date": day(2)},
                {"period_name": "reversed", "first_date": day(3), "last_date": day(1)},
            ]
        },
    ),
    "afr_by_quarter": Example(
        [
            fails(1),
            on(92),
            on(0),
            on(1, date="2025-09-30 00:00:00"),
            on(1, date="2026-02-30"),
        ],
        [
            ("2025_Q3", 2, 1, AFR_MULTIPLIER / 2),
            ("2026_Q1", 1, 0, 0.0),
            ("other", 2, 0, 0.0),
        ],
    ),
    "afr_by_rule_family": Example(
        [fails(1), on(1, model="sx"), on(1, model="x")],
        [
            (M, 3, "S", 1, 1, AFR_MULTIPLIER, AFR_MULTIPLIER / 2),
            ("sx", 3, "S", 1, 0, 0.0, AFR_MULTIPLIER / 2),
        ]
        + [("x", None, "Other", 1, 0, 0.0, 0.0)],
        {
            "prefix_rules": [
                {"rule_no": rule_no, "prefix": prefix, "family": str(prefix).upper()}
                for rule_no, prefix in enumerate([None, "", "_", "s", "STA"])
            ]
        },
    ),
    "afr_by_temperature": Example(
        [on(1, smart_194_raw=temperature) for temperature in (20, 29, 100)]
        + [on(8, smart_194_raw=40), fails(9, smart_194_raw=0), on(9), on(16)],
        [(25, 1, 0, 0.0), (40, 1, 1, AFR_MULTIPLIER)],
    ),
    "afr_change_points": Example(
        [on(1), fails(2), on(3), fails(1, model="one day")],
        [(M, day(2), 2 * math.log(1.5), 0.0, AFR_MULTIPLIER / 2)],
    ),
    "afr_manufacturer_rollup": Example(
        [fails(92), on(93), on(1, model="")],
        [
            (*group, *metrics)
            for group in [
                ("model", "Seagate", M),
                ("manufacturer", "Seagate", ""),
                ("fleet", "", ""),
            ]
            for metrics in [
                ("2025_Q3", 1, 1, AFR_MULTIPLIER),
                ("2025_Q4", 1, 0, 0.0),
                ("all", 2, 1, AFR_MULTIPLIER / 2),
            ]
        ],
    ),
    "afr_quarter_change": Example(
        [on(92), fails(93), fails(274), fails(275), on(1, model="N")],
        [
            (M, 1, 1, 0.0, AFR_MULTIPLIER, AFR_MULTIPLIER, 1, 1),
            ("N", 1, 0, 0.0, None, None, 1, None),
        ],
    ),
    "afr_rolling_30d": Example(
        [fails(1), on(30), on(31)],
        [
            (M, day(1), 1, 1, AFR_MULTIPLIER, AFR_MULTIPLIER),
            (M, day(30), 2, 1, AFR_MULTIPLIER / 2, AFR_MULTIPLIER / 2),
            (M, day(31), 2, 0, 0.0, AFR_MULTIPLIER / 3),
        ],
    ),
    "best_models_per_capacity": Example(
        [*(on(1, model=name) for name in "BCDD"), fails(1, capacity_bytes=5 * 10**11)]
        + [fails(1, capacity_bytes=0)],
        [
            (1, *ranked_model, 0, 0.0, AFR_MULTIPLIER / 5)
            for ranked_model in [(1, "D", 2), (2, "B", 1), (3, "C", 1)]
        ],
    ),
    "failure_rate_sql_top20": Example(
        [*MIXED_SNAPSHOTS, on(1), *(on(1, model=f"N{n:02}") for n in range(20))]
        + [on(1, model="A", failure=None)],
        [(M, 3, 1, 12166.6667), *((f"N{n:02}", 1, 0, 0.0) for n in range(19))],
    ),
    "quarterly_release": Example(
        [
            on(1, model=" n\t 1"),
            on(2, model="N 1"),
            on(4, model="Z"),
            fails(93, model=""),
            on(94),
        ],
        [
            ("N", "2025_Q3", 1, 2, 1, AFR_MULTIPLIER / 2, AFR_MULTIPLIER / 2),
            ("unknown", "2025_Q3", 1, 1, 0, 0.0, 0.0),
        ]
        + [("unknown", "2025_Q4", 1, 1, 1, AFR_MULTIPLIER, AFR_MULTIPLIER / 2)],
        {
            "snapshot_revisions": [
                *REVISION_TABLES["snapshot_revisions"],
                make_revision(6, "2025-09-30", "B", model=None),
                make_revision(7, "2025-10-01", "B", model="\u00a0", failure=1),
            ]
        },
    ),
    "risky_segments": Example(
        [fails(1, smart_9_raw=8760)] * 3 + [on(1, smart_9_raw=8759)] * 3,
        [
            (model, datacenter, "1", legacy, 3, 3, AFR_MULTIPLIER, 2.0)
            for model in ("", M)
            for datacenter in ("", "unknown")
            for legacy in ("", "unknown")
        ],
    ),
    "survival_curves": Example(
        [
            fails(1, smart_9_raw=47),
            on(1, "B", smart_9_raw=24),
            fails(2, "B", smart_9_raw=72),
        ]
        + [on(1, "C", smart_9_raw=48), on(2, "C", smart_9_raw=72), fails(1, "D")],
        [(M, 1, 2, 1, 0.5), (M, 3, 2, 1, 0.25)],
    ),
}

PROFILE_EXAMPLES = {
    "average_capacity": Example(
        [
            on(1, capacity_bytes=capacity)
            for capacity in (9 * 10**18, 9 * 10**18, -2 * 10**18, None)
        ],
        [(4, Decimal(16 * 10**18), 4e6, 2, 9e6)],
    ),
    "clean_snapshots": Example(
        [
            on(1, model=""),
            on(1, model=" ", capacity_bytes=0),
            on(1, model="ct5", date=None),
        ],
        [("2025-07-01", " ", "Other", None, 0), (None, "ct5", "Crucial", 10**12, 0)],
    ),
    "csv_inferred_scan": Example(
        [],
        [("a", "bigint", 2, 2), ("b", "double", 2, 2), ("c", "string", 0, 2)],
        files(x=["a,b,c", "1,.5", ""], y=["b,a", "7,2147483648,surplus"]),
    ),
    "file_edge_samples": Example(
        [],
        [("head", 2, "q/f/a.csv", '"x', 'y"', "", "", "")]
        + [
            ("tail", line_no, "q/f/b.csv", str(line_no), "", "", "", "")
            for line_no in range(3, 8)
        ],
        files(a=[HEADER, '"x,y"\r'], b=list("1234567")),
    ),
    "file_inventory": Example(
        [],
        [("q/f", 2, 1, 1, 4, 1), ("q", 1, 2, 1, 5, 2)],
        {
            "snapshot_lines": make_line_rows(
                {"q/f/g/a.csv": ["é\r"], "q/b.CSV": [""], "c.csv": ["x"]}
            )
        },
    ),
    "header_drift_check": Example(
        [],
        [("q/f/a.csv", 6, True, None, "", "")]
        + [("q/f/b.csv", 7, False, "q/f/a.csv", "y,z", "x")],
        files(a=[f"\ufeff{HEADER},x\r"], b=[f"z,{HEADER},y"]),
    ),
    "model_counts": Example(MIXED_SNAPSHOTS, [(M, 2), ("", 2)]),
    "profile_summary": Example(
        MIXED_SNAPSHOTS,
        [("row_count", 4.0), ("unique_models", 2.0), ("failure_count", 1.0)]
        + [("average_capacity_tb", 0.75)],
    ),
    "schema_listing": Example(
        [],
        [("q/f/a.csv", 1, "x", 2), ("q/f/a.csv", 2, "", 2)],
        files(a=["\ufeffx,\r"], b=["x,"]),
    ),
    "top_capacities": Example(
        [on(1, capacity_bytes=capacity) for capacity in (None, 1600, 800, -1, -1)],
        [(1, -1, 2), (2, 800, 1), (3, 1600, 1), (4, None, 1)],
    ),
    "top_models": Example(
        [*MIXED_SNAPSHOTS, on(1, model="z")], [(M, 2, 1), ("", 2, 2), ("z", 1, 3)]
    ),
}

AUDIT_EXAMPLES = {
    "capacity_backfill": Example(
        [on(n, capacity_bytes=capacity) for n, capacity in enumerate([0, 5, None, 7])]
        + [on(1, capacity_bytes=-1), on(1, "B", capacity_bytes=-1)],
        [("A", day(0), 5, day(1)), ("A", day(2), 5, day(1)), ("B", day(1), None, None)],
    ),
    "daily_quality_report": Example(
        [*MIXED_SNAPSHOTS[2:], on(1, "", date=None, model=" ", failure=2)],
        [("2025-07-02", True, 2, 1, 1, 0, 2, 1, 1), ("", False, 1, 0, 0, 1, 0, 0, 1)],
    ),
    "delivery_lateness": Example(
        [*[on(31)] * 99, fails(31, delivered_at=morning_timestamp(33))],
        [("unknown", "2025-07", 100, 1, 1, 1, 2)],
    ),
    "drive_record_conflicts": Example(
        [
            fails(1, vault_id=1),
            fails(1, vault_id=2, model=""),
            fails(2, capacity_bytes=0),
        ]
        + [on(1, vault_id=3), on(2, vault_id=None)]
        # Day 18 is the last day of a 64-day block.
        + [on(17, "B"), fails(18, "B"), on(19, "B", model="N"), on(100, "B")],
        [
            ("A", "two_vaults", 1),
            ("A", "failed_again", 2),
            ("A", "seen_after_failure", 1),
        ]
        + [("B", "several_models", 2), ("B", "seen_after_failure", 2)],
    ),
    "model_name_variants": Example(
        [on(1, model="é x"), on(1, model="É\u00a0\tX ")],
        [(model, "É X", "É\u00a0\tX ", 1, 2) for model in ("é x", "É\u00a0\tX ")],
    ),
    "reporting_gaps": Example(
        [on(1), on(5), on(9), on(2, "B"), on(3, None)], [("A", day(1), day(5), 1)]
    ),
    "resent_day_files": Example(
        [],
        [("q/f/b.csv", "q/f/a.csv", 2)],
        files(a=["h", "1", "2"], b=["H\r", "1\r", "2\r"], c=["h", "2", "1"]),
    ),
    "smart_counter_resets": Example(
        [
            on(n, smart_12_raw=count)
            for n, count in [(1, 9), (2, 9), (3, None), (4, 1), (4, 8)]
        ],
        [("A", 12, day(4), 8, day(2), 9)],
    ),
    "vault_outages": Example(
        [on(1, vault_id=1), on(2, vault_id=2), on(3), on(5, "B", vault_id=1)],
        [(1, day(1), day(5), 1)],
    ),
}

FLEET_EXAMPLES = {
    "capacity_growth_forecast": Example(
        [
            on(n, serial, datacenter=datacenter)
            for n, serial, datacenter in zip((1, 1, 1, 3, 5), "AABAA", "xxxxy")
        ],
        [("x", 2, 0.0, -45.0), ("y", 1, None, None)],
    ),
    "drive_location_history": Example(
        [on(n, **SLOT) for n in (1, 3, 4, 6)]
        + [on(4, **SLOT | {"vault_id": 9}), on(2, vault_id=9)],
        [("A", day(1), day(4), 1, 2, 3, 2), ("A", day(4), day(6), 9, 2, 3, 1)]
        + [("A", day(6), None, 1, 2, 3, 1)],
    ),
    "drive_wear_rank": Example(
        [
            on(1, serial, smart_5_raw=sectors)
            for serial, sectors in zip("AABD", (0, 4, 4, None))
        ]
        + [on(1, "C", smart_5_raw=0, model=None)],
        [("A", M, 4, 1, 1), ("B", M, 4, 1, 1), ("C", "unknown", 0, 3, 1)],
    ),
    "fleet_daily_census": Example(
        [on(1), fails(1), on(1, "B", capacity_bytes=-1), on(3, "C")],
        [(day(1), 2, 1.0, 2, 1, 1), (day(3), 1, 1.0, 1, 0, 0)],
    ),
    "fleet_turnover": Example(
        [
            fails(92),
            on(185),
            fails(1, "B"),
            on(1, "C"),
            fails(93, "C"),
            on(0, "D"),
            on(274, "D"),
        ],
        [(M, 1, 1, 1, 1)],
    ),
    "install_cohort_failures": Example(
        [
            on(1, serial, smart_9_raw=hours)
            for serial, hours in zip("ABCD", (719, 0, 0, 720))
        ]
        + [fails(31), fails(32, "B"), on(30, "C")],
        [(M, "2025-07", 3, 1, 1, 1, 0.5)],
    ),
    "slot_replacements": Example(
        [fails(1, **SLOT), on(1, "B", **SLOT), on(2, **SLOT), on(4, "C", **SLOT)]
        + [fails(4, "D", **SLOT), fails(1, "E", vault_id=1)],
        [
            ("A", day(1), 1, 2, 3, "C", day(4), 3),
            ("D", day(4), 1, 2, 3, None, None, None),
        ],
    ),
    "spares_forecast": Example(
        [*[on(2)] * 88, fails(2, "B"), on(1, "C")], [("unknown", M, 1, 1.0, 3)]
    ),
    "temperature_outliers": Example(
        [
            on(1, serial, vault_id=1, smart_194_raw=temperature)
            for serial, temperature in zip(
                "ABCDEFFG", (20, 20, 29, 31, 39, 40, 10, 255)
            )
        ],
        [(1, day(1), "F", 40, 30.0, 6)],
    ),
    "vault_excess_failures": Example(
        [fails(1, vault_id=1), *[on(1)] * 3, on(1, model="N", vault_id=2)],
        [(1, 1, 1, 0.25, 4.0, 1.5), (2, 1, 0, 0.0, None, None)],
    ),
    "vault_exchange_groups": Example(
        [
            on(1, serial, vault_id=vault)
            for serial, vault in zip("AABBCC", (3, 2, 2, 1, 4, None))
        ],
        [(1, 1, 3, 2), (2, 1, 3, 2), (3, 1, 3, 2), (4, 4, 1, 1)],
    ),
    "vault_failure_bursts": Example(
        [fails(n, serial, vault_id=1) for n, serial in zip((1, 4, 7, 11, 12), "AABCC")],
        [(1, day(1), day(7), 2, 0, 1)],
    ),
    "write_load_by_model": Example(
        [on(n, smart_241_raw=blocks) for n, blocks in enumerate([9, 0, None, 10**9])],
        [(M, 1, 2, 0.512, 93.44)],
    ),
}

SMART_EXAMPLES = {
    "replacement_policy_backtest": Example(
        [
            on(1, smart_5_raw=5),
            on(2, smart_5_raw=2),
            on(3, smart_5_raw=8),
            fails(4, smart_5_raw=9),
        ]
        + [on(5, smart_5_raw=7), on(1, "B", smart_5_raw=2), on(2, "B"), fails(1, "C")],
        [
            (5, 2, 2, 1, 4, AFR_MULTIPLIER / 3),
            (5, 5, 1, 1, 3, AFR_MULTIPLIER / 4),
            (5, 8, 1, 1, 1, AFR_MULTIPLIER / 6),
        ],
    ),
    "smart_column_profile": Example(
        [on(1, smart_5_raw=sectors) for sectors in (0, 4, None)],
        [
            ("smart_5_raw", 2, 1, 1, 0, 4, 2.0, 2.0),
            ("smart_5_normalized", 0, 3, 0, *[None] * 4),
        ],
        only="startswith(column_name, 'smart_5')",
    ),
    "smart_correlations": Example(
        [
            on(1, smart_5_raw=sectors, smart_9_raw=hours)
            for sectors, hours in [(1, 2), (2, 1), (3, 3), (9, None)]
        ],
        [("failure", "smart_5_raw", 4, None), ("failure", "smart_9_raw", 3, None)]
        + [("smart_5_raw", "smart_9_raw", 3, 0.5)],
        only="pair_rows > 0",
    ),
    "smart_coverage_by_model": Example(
        [
            on(1, smart_5_raw=0, smart_9_raw=1),
            on(1, smart_9_raw=2),
            on(1, model="", smart_1_raw=1),
        ],
        [(M, 5, 1, 0.5, False), (M, 9, 2, 1.0, True)],
    ),
    "smart_distribution_shift": Example(
        [
            on(1, smart_5_raw=1),
            on(92, smart_5_raw=3, smart_9_raw=1),
            on(185, smart_5_raw=2),
        ]
        + [on(93, smart_5_raw=0)],
        [(M, 5, 2, 1, 1, 0.5), (M, 9, 1, 0, None, None)],
    ),
    "smart_prefailure_trend": Example(
        [on(n, smart_5_raw=1) for n in (0, 1, 32)]
        + [
            fails(31, smart_5_raw=3),
            on(31, smart_5_raw=0),
            fails(1, "B", smart_5_raw=0),
        ],
        [(5, 30, 1, 1.0, 1.0), (5, 0, 2, 0.5, 1.5)],
    ),
    "smart_warning_signals": Example(
        [on(1, smart_5_raw=0), fails(2, smart_5_raw=9), on(1, "B", smart_5_raw=1)],
        [
            (5, 0, 1, 1, 0, 0.0, 0.0),
            *(
                (attribute_id, 0, 0, 0, 0, None, None)
                for attribute_id in (187, 188, 197, 198)
            ),
        ],
    ),
}

STREAM_EXAMPLES = {
    "stream_apply_revisions": Example(
        [],
        [
            ("A", "2025-07-01", 1, False, M, None, None, 1),
            ("A", "2025-07-02", 2, True, None, None, None, 1),
            ("A", "2025-07-03", 4, False, "N", None, 1, 2),
        ],
        REVISION_TABLES,
    ),
    "stream_drive_status": Example(
        [
            on(2, smart_9_raw=1),
            on(2, model=None, vault_id=7),
            fails(1, delivered_at=morning_timestamp(9)),
        ],
        [("A", day(2), M, None, 1, True)],
    ),
    "stream_model_ranking": Example(
        [*MIXED_SNAPSHOTS, on(3), on(1, model="N", failure=None)],
        [
            (M, 3, 1, 12166.6667, 1, morning_timestamp(4)),
            ("N", 1, None, None, 2, morning_timestamp(2)),
        ],
    ),
    "stream_silent_drives": Example(
        [on(1), on(4), fails(8), fails(4, "B"), on(5, "C")],
        [
            ("A", morning_timestamp(5), morning_timestamp(9), False),
            ("B", morning_timestamp(5), None, True),
        ],
    ),
    "stream_smart_alerts": Example(
        [
            on(n, smart_5_raw=sectors)
            for n, sectors in [(1, 50), (8, 60), (9, 69), (17, 99)]
        ],
        [("A", 5, day(8), 60, 10)],
    ),
    "stream_vault_alerts": Example(
        [fails(n, serial, vault_id=1) for n, serial in zip((1, 6, 6, 7), "ABCC")],
        [(1, day(6), 3), (1, day(7), 3)],
    ),
    "stream_warning_to_failure": Example(
        [
            *(on(n, smart_197_raw=1) for n in (0, 1, 1, 14, 15)),
            fails(15),
            fails(1, "B"),
        ],
        [("A", day(15), 2, 14), ("B", day(1), 0, None)],
    ),
    "stream_weekly_afr": Example(
        [
            fails(0, delivered_at=morning_timestamp(7)),
            on(6),
            fails(7, delivered_at=morning_timestamp(15)),
        ],
        [
            ("unknown", day(0), 2, 1, AFR_MULTIPLIER / 2, 0),
            ("unknown", day(7), 0, 0, None, 1),
        ],
    ),
}
