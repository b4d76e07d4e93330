"""Builders for small synthetic test datasets.

All values here, including the deliberately corrupted text, are synthetic.
"""

import io
import random
import zipfile
from collections.abc import Mapping, Sequence
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SMART_ATTRIBUTES = (1, 5, 9, 12, 187, 188, 194, 197, 198, 199, 241, 242)
HEADER = "date,serial_number,model,capacity_bytes,failure"

_CORE_FIELDS = [
    ("date", pa.string()),
    ("serial_number", pa.string()),
    ("model", pa.string()),
    ("capacity_bytes", pa.int64()),
    ("failure", pa.int32()),
]
SCHEMAS = {
    "drive_snapshots": [
        *_CORE_FIELDS,
        ("datacenter", pa.string()),
        *[(name, pa.int64()) for name in ("cluster_id", "vault_id", "pod_id")],
        ("pod_slot_num", pa.int32()),
        ("is_legacy_format", pa.bool_()),
        ("smart_5_normalized", pa.int32()),
        *[(f"smart_{attribute}_raw", pa.int64()) for attribute in SMART_ATTRIBUTES],
        ("delivered_at", pa.timestamp("us")),
    ],
    "snapshot_lines": [
        ("path", pa.string()),
        ("line_no", pa.int64()),
        ("line", pa.string()),
        ("modified_at", pa.timestamp("us")),
    ],
    "snapshot_archives": [
        ("archive_id", pa.int64()),
        ("file_name", pa.string()),
        ("uploaded_at", pa.timestamp("us")),
        ("content", pa.binary()),
    ],
    "snapshot_revisions": [
        ("revision_id", pa.int64()),
        ("revised_at", pa.timestamp("us")),
        ("op", pa.string()),
        *_CORE_FIELDS,
        ("reason", pa.string()),
    ],
    "prefix_rules": [
        ("rule_no", pa.int64()),
        ("prefix", pa.string()),
        ("family", pa.string()),
    ],
    "report_periods": [
        ("period_name", pa.string()),
        ("first_date", pa.date32()),
        ("last_date", pa.date32()),
    ],
}

_MODELS = ("STA-1", "WDC B2", "toshiba c3", "Ølvrik D4")
_EDGE_CASE_MODELS = (
    None,
    "",
    " ",
    "sta-1",
    " STA-1",
    "STA-1\t",
    "WDC\u00a0 B2",
    "unknown",
    "Seagate E5",
    "CT" * 600,
    'HGST "F6", rev\\B',
    "two\nlines",
    "cr\rinside",
    "crlf\r\ninside",
    "\U0001f4be",
    "Ａ",
    "#7",
)
_EDGE_CASE_DATES = (
    None,
    "",
    "7/4/25",
    "2025-7-4",
    "2026-02-30",
    "2025-09-30 00:00:00",
    " 2025-09-29",
    "2025-09-29\n",
    "2025-09-1T",
    "0000-00-00",
    "1969-12-20",
)
_EDGE_CASE_VALUES = {
    "date": _EDGE_CASE_DATES,
    "serial_number": (None, "", " ", "D01"),
    "model": _EDGE_CASE_MODELS,
    "capacity_bytes": (None, 0, -1, 800, 1600, 2_500_000_000_000, 2**63 - 1),
    "failure": (None, None, 2, -1),
    "datacenter": (None, "", "unknown"),
    "vault_id": (None, None, None, -3),
    "pod_id": (None, 9),
    "pod_slot_num": (None,),
    "is_legacy_format": (None,),
    "smart_5_raw": (None, -4),
    "smart_9_raw": (None, -1, -9000, 0),
    "smart_187_raw": (None,),
    "smart_188_raw": (None, None, None, 2**60 + 1),
    "smart_194_raw": (None, 0, 255, 1, 99),
    "smart_241_raw": (None, 0, 2**62 + 1),
}
_DAYS = [
    *(date(2025, 8, 20) + timedelta(n) for n in range(43)),
    *(date(2025, 12, 31) + timedelta(n) for n in range(40)),
]
_EDGE_CASE_LINES = (
    "",
    HEADER + ",note",
    "2025-07-01",
    "2025-07-01,X1,STA-1",
    ",,,,,",
    "2025-07-01,X1,STA-1,100,1",
    "2025-07-01,X2,STA-1,1.6E+13,1.0,7",
    "2025-07-01,X3,WDC B2,-1,x,7",
    "2025-07-01,X4,,200,1,7",
    '"2025-07-01","X5","wdc b2","300","1",7',
    '2025-07-01,X6,"HGST F6, rev B",400,1,7',
    '2025-07-01,X7,"say ""hi""",500,0,"7"',
    '2025-07-01,"",back\\slash,+600,+1,-7',
    '2025-07-01,X8,"cut, off',
    "2025-07-01,X9, STA-1 , 700,01,7 ",
    "2025-02-30,X1,STA-1,0,0,7",
    "2025-07-01,X1,CT9,99999999999999999999,2147483648,",
    "2025-07-01,X1,STA-1,100,1,7,8,9",
    "#2025-07-01,X1,Ølvrik D4,.5,1e0,7",
    '2025-07-01,X1,3.5" disk,100,0,7',
    "2025-07-01,X1,MICRON,5,,7",
)


def table(name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build one of the six input tables from dictionaries. Omitted columns are null."""
    return pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[name]))


def write_data_folder(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write a data folder with up to three Parquet files per table. Omitted tables are empty."""
    for name in SCHEMAS:
        rows = tables.get(name, [])
        (folder / f"{name}.parquet").mkdir(parents=True)
        for part in range(3 if rows else 1):
            pq.write_table(
                table(name, rows[part::3]), folder / f"{name}.parquet/{part}.parquet"
            )
    return str(folder)


def make_snapshot(day: date | str, serial: str | None, **overrides) -> dict:
    """Build a snapshot row, by default for a healthy drive and delivered the next morning."""
    day = date.fromisoformat(day) if isinstance(day, str) else day
    delivered = datetime.combine(day + timedelta(1), time(3))
    defaults = {
        "model": "STA-1",
        "capacity_bytes": 10**12,
        "failure": 0,
        "delivered_at": delivered,
    }
    return {"date": day.isoformat(), "serial_number": serial, **defaults, **overrides}


def make_revision(
    rev_id: int, day: str, serial: str, op: str = "upsert", **overrides
) -> dict:
    """Build a revision row, by default timestamped long after the snapshot date."""
    defaults = {
        "revision_id": rev_id,
        "revised_at": datetime(2027, 1, 1),
        "op": op,
        "model": "STA-1",
    }
    return {"date": day, "serial_number": serial, **defaults, **overrides}


def make_line_rows(files: Mapping[str, Sequence[str]]) -> list[dict]:
    """Build line table rows. ``modified_at`` is in 2026 if the path contains "2026", else 2025."""
    return [
        {
            "path": path,
            "line_no": line_no,
            "line": line,
            "modified_at": datetime(2026 if "2026" in path else 2025, 1, 1),
        }
        for path, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def write_text_files(root: Path, files: Mapping[str, Sequence[str]]) -> str:
    """Write text files under ``root``."""
    for path, lines in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(root)


def make_zip_archive(
    members: Mapping[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Return the bytes of a zip archive containing the given members."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, data in members.items():
            archive.writestr(name, data)
    return buffer.getvalue()


def generate_edge_case_snapshots(seed: int = 7) -> list[dict]:
    """Generate snapshots for 60 drives with shared slots, bad data and heavy skew on one serial."""
    rng = random.Random(seed)
    rows = [
        row for drive_id in range(60) for row in _generate_drive_history(drive_id, rng)
    ]
    for row in rng.sample(rows, len(rows) // 10):
        delay = timedelta(hours=rng.choice((0, 0, 72, 73, 24 * 7, 500, -99)))
        rows.append({**row, "delivered_at": row["delivered_at"] + delay})
    for row in rows:
        for name, values in _EDGE_CASE_VALUES.items():
            if rng.random() < 0.03:
                row[name] = rng.choice(values)
    hot_key_rows = [
        {**row, "serial_number": "N/A", "vault_id": 40} for row in rng.sample(rows, 150)
    ]
    rows += hot_key_rows + [hot_key_rows[0]] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _generate_drive_history(drive_id: int, rng: random.Random) -> list[dict]:
    days = _DAYS[rng.choice((0, 0, rng.randrange(70))) :]
    days = days[: rng.choice((len(days), rng.randrange(1, len(days) + 1)))]
    failure_day = days[-rng.choice((1, 1, min(5, len(days))))] if drive_id % 4 else None
    initial_hours = rng.choice((3, 700, 9000, 20000, 20100))
    bad_sectors = 0
    vault_id = 2 * (drive_id % 5)
    rows = []
    for day in days:
        bad_sectors += rng.choice((0, 0, 0, 4, 9, 10, 30)) if drive_id % 3 == 0 else 0
        vault_id += rng.random() < 0.004
        if rng.random() < 0.15 and day != failure_day:
            continue
        age_days = (day - days[0]).days
        rows.append(
            make_snapshot(
                day,
                f"D{drive_id:02}",
                model=_MODELS[drive_id % 7 % 4],
                capacity_bytes=(4 + drive_id % 2 * 12) * 10**12,
                failure=int(day == failure_day or rng.random() < 0.003),
                datacenter=f"site{drive_id % 3}",
                vault_id=vault_id,
                pod_id=drive_id % 2,
                pod_slot_num=drive_id % 4,
                is_legacy_format=drive_id % 5 == 0,
                smart_5_normalized=100,
                smart_5_raw=bad_sectors if drive_id % 11 else None,
                smart_9_raw=initial_hours + 24 * age_days,
                smart_12_raw=3,
                smart_187_raw=bad_sectors // 7 if drive_id % 2 else None,
                smart_188_raw=0,
                smart_194_raw=rng.choice((28, 29, 30, 31, 40, 45)),
                smart_197_raw=rng.choice((0, 0, 0, 12)) if drive_id % 5 == 1 else 0,
                smart_198_raw=bad_sectors % 20,
                smart_199_raw=drive_id % 6,
                smart_241_raw=age_days * 10**9,
                smart_242_raw=age_days % 50,
            )
        )
    return rows


def generate_edge_case_revisions(
    snapshots: Sequence[Mapping], seed: int = 7
) -> list[dict]:
    """Generate revisions with tied or stale timestamps, duplicates, and null or unmatched keys."""
    rng = random.Random(seed)
    targets = [*rng.sample(snapshots, 120), make_snapshot("2024-05-05", "NEW")]
    operations = ("upsert", "upsert", "upsert", "delete", "delete", "DELETE", None)
    rows = []
    for revision_id in rng.sample(range(-50, 1000), 300):
        target = rng.choice(targets)
        rows.append(
            {
                "revision_id": revision_id,
                "revised_at": target["delivered_at"]
                + timedelta(rng.choice((-1, 0, 0, 40))),
                "op": rng.choice(operations),
                "date": target["date"],
                "serial_number": target["serial_number"],
                "model": rng.choice((*_MODELS, "only revised", "", None)),
                "capacity_bytes": rng.choice((5, None)),
                "failure": rng.choice((0, 1, None)),
            }
        )
    return rows + rows[:40]


def generate_edge_case_files() -> dict[str, list[str]]:
    """Generate a file tree with malformed lines, mixed headers and paths that need escaping."""
    wide_header = f"{HEADER},smart_9_raw"
    valid_lines = [
        f"2025-07-02,P{n},{_MODELS[n % 4]},{n}000,{int(n % 9 == 0)},{n}"
        for n in range(400)
    ]
    short_lines = ["2026-01-01,X1,STA-1,100,1\r", "", "2026-01-01,X2"]
    return {
        "q3/feed/2025-07-01.csv": [wide_header, *_EDGE_CASE_LINES],
        "q3/feed/2025-07-02.csv": [
            f"{line}\r"
            for line in (f"\ufeff{wide_header}", *valid_lines, *_EDGE_CASE_LINES)
        ],
        "q3/feed/2025-07-03.csv": [f"{wide_header},,note,note"],
        "q3/feed/swapped.csv": [
            "date,model,serial_number,failure",
            "2025-07-04,STA-1,X1,1",
        ],
        "q3/feed/resent/2025-07-01.csv": [wide_header, *_EDGE_CASE_LINES],
        "q3/feed/2025-07-05.csv.tmp": [wide_header, valid_lines[0]],
        "q3/feed/UPPER.CSV": [wide_header, valid_lines[0]],
        "q3/shallow.csv": [wide_header, valid_lines[1]],
        "q1 2026/a+b 100%/z[1]{2}.csv": [HEADER, *short_lines],
        "notes.txt": ["température", ""],
    }


def generate_edge_case_archives() -> list[dict]:
    """Generate duplicate, truncated and corrupt uploads with boundary values for each data type."""
    columns = {
        "small": ("2147483647", "-2147483648", "+000000000000000000007"),
        "large": ("2147483648", "-9223372036854775808", ""),
        "huge": ("9223372036854775808", "1", "2"),
        "fraction": ("1.", "-.5", "1.6E+13"),
        "padded": ("1", " 2", "3"),
        "suffixed": ("1d", "2", "3"),
        "signs": ("-", "+", "1"),
        "day": ("2024-02-29", "", "1999-12-31"),
        "Day": ("2025-02-29", "", ""),
        "flag": ("TRUE", "false", '"True"'),
        "mixed": ("1", "true", ""),
        "a.b `c`": ("٣", "1", ""),
        "never": ("", '""', ""),
    }
    boundary_csv = "\n".join(map(",".join, [columns, *zip(*columns.values())]))
    day_files = {
        path: "\n".join(lines) + "\n"
        for path, lines in generate_edge_case_files().items()
    }
    extra_files = {
        "edges.csv": boundary_csv,
        "empty.csv": "",
        "a/._x.csv": b"\x00\xff",
        "lone.csv": "lone",
    }
    intact = make_zip_archive({**day_files, **extra_files})
    uncompressed = make_zip_archive(day_files, zipfile.ZIP_STORED)
    corrupt = uncompressed.replace(b"2026-01-01,X2", b"2026-01-01,Y2")
    uploads = [
        intact,
        intact,
        uncompressed,
        corrupt,
        intact[:-200],
        b"",
        make_zip_archive({}),
    ]
    metadata = {"file_name": "days.zip", "uploaded_at": datetime(2026, 1, 1)}
    return [
        {"archive_id": archive_id, **metadata, "content": content}
        for archive_id, content in enumerate(uploads, -1)
    ]


def write_edge_case_folder(folder: Path) -> str:
    """Write a data folder with edge-case data in every table."""
    snapshots = generate_edge_case_snapshots()
    prefixes = [
        "STA-1\t",
        "st",
        "STA",
        "%",
        "W_C",
        "",
        None,
        "ølv",
        "TOSHIBA C3 and more",
        " ",
        "ST",
    ]
    period_bounds = [None, date(1900, 1, 1), *_DAYS[::11], date(9999, 12, 31)]
    return write_data_folder(
        folder,
        drive_snapshots=snapshots,
        snapshot_lines=make_line_rows(generate_edge_case_files()),
        snapshot_archives=generate_edge_case_archives(),
        snapshot_revisions=generate_edge_case_revisions(snapshots),
        prefix_rules=[
            {
                "rule_no": rule_no,
                "prefix": prefix,
                "family": ("One", "Two", "Other")[rule_no % 3],
            }
            for rule_no, prefix in enumerate(prefixes, -2)
        ],
        report_periods=[
            {"period_name": f"{start} to {end}", "first_date": start, "last_date": end}
            for start in period_bounds
            for end in period_bounds
        ],
    )
