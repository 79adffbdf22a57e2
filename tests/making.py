"""Builders for test input tables. All places, people, counts and corrupted lines are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shareshift.schema import RETURN_TYPES

START_TIME = datetime(2025, 2, 3, tzinfo=timezone.utc)
CSV_HEADER = ",".join(RETURN_TYPES)
DEM, REP = "DEMOCRAT", "REPUBLICAN"

_TEXT = pa.string()
_LONG = pa.int64()
_TIME = pa.timestamp("us", "UTC")
_RESULT_FIELDS = {
    "year": pa.int32(),
    "state": _TEXT,
    "state_po": _TEXT,
    "county_name": _TEXT,
    "county_fips": _LONG,
    "candidate": _TEXT,
    "party": _TEXT,
    "mode": _TEXT,
    "candidatevotes": _LONG,
    "totalvotes": _LONG,
}
SCHEMAS = {
    "election_returns": _RESULT_FIELDS,
    "return_files": {
        "file_id": _LONG,
        "file_name": _TEXT,
        "received_at": _TIME,
        "csv_text": _TEXT,
    },
    "return_revisions": {
        "revision_id": _LONG,
        "issued_at": _TIME,
        "received_at": _TIME,
        "withdrawn": pa.bool_(),
        **_RESULT_FIELDS,
    },
    "dashboard_selections": {
        "selection_id": _LONG,
        "region": _TEXT,
        "picked_states": pa.list_(_TEXT),
        "drill_state": _TEXT,
        "show_all": pa.bool_(),
    },
    "region_presets": {"region": _TEXT, "state": _TEXT},
}


def result(
    year,
    state,
    county,
    candidate_votes,
    total_votes,
    party=DEM,
    mode="TOTAL",
    **overrides,
) -> dict:
    """Build one row of the ``election_returns`` table."""
    return {
        "year": year,
        "state": state,
        "state_po": state and state[:2],
        "county_name": county,
        "county_fips": None,
        "candidate": party and f"{party} NOMINEE",
        "party": party,
        "mode": mode,
        "candidatevotes": candidate_votes,
        "totalvotes": total_votes,
        **overrides,
    }


def make_revision(
    revision_id: int,
    offset_hours: float,
    row: dict,
    withdrawn: bool = False,
    delay_hours: float = 0,
) -> dict:
    """Build a revision of ``row`` issued ``offset_hours`` after ``START_TIME`` and received ``delay_hours`` later."""
    issued_at = START_TIME + timedelta(hours=offset_hours)
    timestamps = {
        "issued_at": issued_at,
        "received_at": issued_at + timedelta(hours=delay_hours),
    }
    return {**row, **timestamps, "revision_id": revision_id, "withdrawn": withdrawn}


def make_delivery(file_id: int, csv_text: str, file_name: str | None = None) -> dict:
    return {
        "file_id": file_id,
        "file_name": file_name or f"{file_id}.csv",
        "received_at": START_TIME,
        "csv_text": csv_text,
    }


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table_name]))
    )


def append_to_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Append the rows to each named table as a new Parquet part file, and return the data directory."""
    for table_name, rows in tables.items():
        table_dir = data_dir / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table_name])), part_file
        )
    return str(data_dir)


STATES = [
    "ALDER",
    "ALDER ",
    "alder",
    "O'BIRCH",
    "CEDAR-ÉLM",
    "",
    "FIR",
    "GUM",
    "DISTRICT OF COLUMBIA",
    None,
]
COUNTIES = [
    None,
    "",
    "LAKE",
    "Lake",
    "ST. ANNE'S",
    'OLD "MILL", EAST',
    "PEÑA",
    "𝒜STRAL",
    "ﬁELD",
    "X" * 1200,
]
REGIONS = ["All States", "Swing States", "West", "Nowhere", "FIR"]


def generate_dirty_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all five input tables from low-cardinality values, so nulls, duplicates and ties are common."""
    rng = random.Random(seed)
    returns = _generate_dirty_returns(rng)
    presets = [
        (region, state)
        for region in REGIONS[:3]
        for state in rng.sample(STATES[:-1], 5)
    ]
    presets += [presets[-1], ("Nowhere", "ATLANTIS"), ("FIR", "GUM")]
    selections = [
        {
            "selection_id": selection_id,
            "region": rng.choice([*REGIONS, "Gone"]),
            "picked_states": rng.choices([*STATES, "West"], k=rng.choice([0, 0, 1, 3])),
            "drill_state": rng.choice([*STATES, "'; DROP VIEW x; --"]),
            "show_all": rng.random() < 0.3,
        }
        for selection_id in range(60)
    ]
    return {
        "election_returns": returns,
        "return_files": _generate_dirty_files(rng, returns),
        "return_revisions": _generate_dirty_revisions(rng, returns),
        "dashboard_selections": selections,
        "region_presets": [
            {"region": region, "state": state} for region, state in presets
        ],
    }


def _generate_dirty_returns(rng: random.Random) -> list[dict]:
    mode_combinations = [["TOTAL"], ["TOTAL"], ["MAIL", ""], ["TOTAL", "Total"]]
    rows = []
    for state in STATES:
        county_names = rng.sample(COUNTIES, rng.choice([1, 2, 6, 10]))
        county_names += [f"WARD {n}" for n in range(rng.choice([0, 0, 30]))]
        for year in (*range(2000, 2025, 4), 2014, 2018, None):
            modes = rng.choice(mode_combinations)
            for fips, county in enumerate(county_names):
                total_votes = rng.choice([8, 100, 100, 4000])
                for party in (DEM, REP, rng.choice(["GREEN", None])):
                    for mode in modes:
                        candidate_votes = rng.choice([0, 1, 3, 23, 40, 40])
                        row = result(
                            year,
                            state,
                            county,
                            candidate_votes,
                            total_votes,
                            party,
                            mode,
                            county_fips=fips,
                        )
                        rows += [
                            _corrupt_row(rng, row)
                            for _ in range(rng.choices([0, 1, 2], [1, 16, 2])[0])
                        ]
    rng.shuffle(rows)
    return rows


def _corrupt_row(rng: random.Random, row: dict) -> dict:
    bad_values_by_column = {
        "state_po": [None, "zz"],
        "county_fips": [None, 0, 3],
        "candidate": [None, "WRITE-IN"],
        "mode": [None, "TOTAL "],
        "candidatevotes": [None, -500, 900],
        "totalvotes": [None, 0, -1, 7],
    }
    return row | {
        column: rng.choice(values)
        for column, values in bad_values_by_column.items()
        if rng.random() < 0.05
    }


def _generate_dirty_revisions(rng: random.Random, returns: list[dict]) -> list[dict]:
    target_rows = rng.sample(returns, 120)
    target_rows += [row | {"mode": "TOTAL"} for row in target_rows[:12]] + [
        target_rows[0]
    ] * 60
    rows = []
    for revision_id in rng.sample(range(1000), 300):
        row = _corrupt_row(
            rng, rng.choice(target_rows) | {"candidatevotes": rng.randrange(50)}
        )
        revision = make_revision(
            revision_id,
            rng.randrange(0, 96, 6),
            row,
            rng.random() < 0.25,
            rng.choice([-1, 24, 25]),
        )
        rows += [revision] * rng.choice([1, 1, 3])
    rng.shuffle(rows)
    return rows


def _generate_dirty_files(rng: random.Random, returns: list[dict]) -> list[dict]:
    def format_csv_field(value: object) -> str:
        text = "NA" if value is None else str(value)
        quoted = '"' + text.replace('"', '""') + '"'
        return quoted if "," in text or '"' in text or rng.random() < 0.1 else text

    files = []
    for file_id in range(1, 9):
        columns = rng.sample([*RETURN_TYPES, "county_fips"], 10)
        lines = [
            ",".join(
                format_csv_field(rng.choice([name, name.upper()])) for name in columns
            )
        ]
        for row in returns[file_id::9]:
            votes_override = (
                rng.choice(["", "1,204", "3.5", " 7", "9" * 19, 5])
                if rng.random() < 0.05
                else None
            )
            row = (
                row
                if votes_override is None
                else row | {"candidatevotes": votes_override}
            )
            line = ",".join(format_csv_field(row[name]) for name in columns)
            malformed_lines = [
                "",
                line[: len(line) // 2],
                line + ",",
                line + '"',
                lines[0],
            ]
            lines.append(rng.choice(malformed_lines) if rng.random() < 0.05 else line)
        line_ending = rng.choice(["\n", "\r\n"])
        files.append(
            make_delivery(
                file_id,
                rng.choice(["", "\N{BOM}"])
                + line_ending.join(lines)
                + rng.choice(["", line_ending]),
            )
        )
    edge_case_csvs = [
        "",
        CSV_HEADER,
        f"\n{CSV_HEADER}\n",
        f"{CSV_HEADER},YEAR\n",
        'year,"state\n1,2',
        "year,,x\n1,2.5,NA\n2,3,NA",
    ]
    files += [make_delivery(10 + i, text) for i, text in enumerate(edge_case_csvs)]
    return [
        files[0] | {"file_id": 21},
        *files,
        files[8] | {"file_id": 22},
        make_delivery(23, files[1]["csv_text"]),
    ]
