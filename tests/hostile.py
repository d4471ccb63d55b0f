"""Generate a copy of the test tables with synthetic, deliberately corrupted values.

Keys and non-nullable columns stay valid. Other columns get nulls, infinities, edge-case strings and a hot
value that covers a third of the rows. Each table is shuffled and split across several files.
"""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import TABLES

EDGE_CASE_FLOATS = [None, math.nan, math.inf, -math.inf, -0.0, -1.0, -0.5, 1e7]
EDGE_CASE_INTEGERS = [None, 0, -1, 3000]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "nan",
    "None",
    " NULL ",
    "missing",
    "Missing",
    "\u3000Y\t",
    "y",
    "2016-05\n",
    "2016-13",
    "\u0662\u0660\u0661\u0666-05",
    "e\u0301",
    "\u00e9",
    "\uffff",
    "\U00020bb7",
    'it\'s `a` \\ "b", c',
    "a\nb",
    " 12 ",
    "1e999",
    "0x1p3",
    "5.",
    "-.5E+1",
    "1d",
]
EDGE_CASE_CSV_FIELDS = [
    '""',
    '""""',
    '"a,""b"""',
    "NA",
    '"NA"',
    " 7 ",
    "back\\",
    '"back\\"',
    "\uffff\u2028",
    'a"b',
    '"a"b',
]
PROTECTED_COLUMNS = {
    "event_id",
    "received_at",
    "revised_at",
    "sale_id",
    "model_name",
    "fold",
    "scored_at",
}


def write_corrupted_copy(source_dir: str, target_dir: Path) -> None:
    rng = random.Random(7)
    for name in TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        rows = (
            _corrupt_lines(rows, rng)
            if name.endswith("_csv")
            else _corrupt_rows(name, table.schema, rows, rng)
        )
        rng.shuffle(rows)
        (target_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(rows[part::3], table.schema),
                target_dir / f"{name}.parquet/{part}.parquet",
            )


def _corrupt_rows(
    table_name: str, schema: pa.Schema, rows: list[dict], rng: random.Random
) -> list[dict]:
    edge_cases_by_type = {
        pa.float64(): EDGE_CASE_FLOATS,
        pa.int64(): EDGE_CASE_INTEGERS,
        pa.string(): EDGE_CASE_STRINGS,
    }
    protected_columns = (
        PROTECTED_COLUMNS
        | {"mid", "mid_storey"}
        | (set() if table_name == "resale_feed" else {"id"})
    )
    for row in rows:
        for field in schema:
            if field.name not in protected_columns and rng.random() < 0.06:
                row[field.name] = rng.choice(edge_cases_by_type[field.type])
        if table_name.startswith("resale"):
            row.update(
                hawker_within_500m=None, precinct_pavilion=None, mall_within_2km=0.1
            )
            if rng.random() < 1 / 3:
                row.update(
                    town="HOT",
                    address="1, HOT ST",
                    tranc_yearmonth="2019-05",
                    vacancy=30.0,
                )
        if table_name == "resale_train" and row["resale_price"] is None:
            row["resale_price"] = math.nan
    if table_name == "resale_feed":
        first_row_by_event_id = {}
        rows = [first_row_by_event_id.setdefault(row["event_id"], row) for row in rows]
    return (
        rows
        if table_name in ("resale_train", "resale_test")
        else rows + [rows[0]] * (len(rows) // 2) + rows[:20]
    )


def _corrupt_lines(rows: list[dict], rng: random.Random) -> list[dict]:
    header = min(rows, key=lambda row: row["line_id"])["line"]
    for row in rows:
        if row["line"] != header and rng.random() < 0.3:
            prefix = row["line"].rpartition(",")[0]
            row["line"] = rng.choice(
                [
                    "",
                    prefix,
                    f"{prefix},1,2",
                    *(f"{prefix},{field}" for field in EDGE_CASE_CSV_FIELDS),
                ]
            )
    return rows
