"""Generate small copies of the test tables with synthetic edge cases and corrupt values.

Keys stay unique and required columns stay non-null; any other value may be null, extreme or malformed.
"""

import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from tablemill.sources.tables import SCHEMAS

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
EDGE_CASE_VALUES = {
    pa.float64(): [
        None,
        float("nan"),
        float("inf"),
        -float("inf"),
        0.0,
        -0.0,
        -1.0,
        -0.5,
        1e-300,
        12345.678,
    ],
    pa.int32(): [None, 0, -1, -40, 100_000],
    pa.int64(): [None, 0, -1, 2**62],
    pa.string(): [
        None,
        "",
        " ",
        "?",
        "missing",
        "y ",
        "é",
        "é",
        "\U0001f600",
        "￮",
        'a,"b"\n',
    ],
}
BOUNDARY_TIMES = [
    datetime(2022, 12, 31, 23, 59, 59, 999999),
    datetime(2023, 1, 1),
    datetime(2023, 12, 31, 23, 59, 59, 999999),
    datetime(2024, 1, 1),
    datetime(2024, 7, 1),
]
DATASETS = ("cars", "biopsies", "ballots", "shellfish", "machines", "fires")

FIRE_LINE_TEMPLATE = "2,8,nov,tue,77.75,140.5,333.25,12.5,19.75,{rh},3.25,0,{area}"
EDGE_CASE_NUMBERS = [
    *[
        "2147483647",
        "2147483648",
        "-2147483648",
        "-2147483649",
        "0" * 30 + "7",
        "-0",
        "+1",
        "-",
        "1.",
        ".5",
    ],
    *[
        "1.5",
        "1e3",
        "NaN",
        "Infinity",
        "1d",
        "0x1",
        "1 2",
        "٣",
        " \t? \r",
        "??",
        "",
        "5\n",
        " 5",
    ],
    *["5\x0b", "9" * 400],
]
EDGE_CASE_LINES = [
    *[
        ("fires", FIRE_LINE_TEMPLATE.format(rh=number, area=0))
        for number in EDGE_CASE_NUMBERS
    ],
    *[
        ("fires", FIRE_LINE_TEMPLATE.format(rh=50, area=number))
        for number in EDGE_CASE_NUMBERS
    ],
    *[
        ("biopsies", f"{code},1,1,1,1,2,?,3,1,1,02")
        for code in (2**63 - 1, 2**63, -(2**63), "?")
    ],
    *[
        ("cars", text)
        for text in (
            None,
            "",
            " \t\r",
            "\n",
            ",,,,,,",
            ",,,,,,,",
            '"a,b",c,d,e,f,g',
            "?",
        )
    ],
    ("ballots", "?" + ",?" * 16),
    ("machines", "?,m1,1,2,3,4,5,6,7,8"),
    ("machines", " v ,\tm1\r,1,2,3,4,5,6,7,8"),
    ("shellfish", "?,?,?,?,?,?,?,?,?"),
    ("../cars", "low,low,2,2,small,low,unacc"),
    ("", ""),
]
EDGE_CASE_GRIDS = [
    *[
        None,
        "",
        "\n\r\n",
        "0,0",
        "0,7\n",
        "1,0\n\n",
        "1,1\n#\r",
        "1,2\n#\r",
        "1,2\r\n#\r\r\n",
        "01,002\nSF\n\n",
    ],
    *[
        "1,2\n\U0001f600 ",
        "1,2\né",
        "2,1\n\n#",
        "\n1,1\n#",
        " 1,1\n#",
        "1,1,1\n#",
        "1234567890,1\n#",
    ],
    *["999999999,999999999\n#", "1,1\ns", "١,1\n#", "1,1\r#"],
]


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> str:
    """Copy the tables with edge-case values, negative keys, split-boundary timestamps and skew (a third of rows)."""
    rng = random.Random(7)
    for name in SCHEMAS:
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = table.to_pylist()
        if name in DATASETS:
            _inject_edge_cases(rows, table.schema, rng)
        rows += _make_extra_rows(name, rows, rng)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
    return str(target_dir)


def write_tables_since(source_dir: Path, target_dir: Path, start_date: datetime) -> str:
    """Copy the tables, keeping rows on or after ``start_date``. Config tables are copied in full."""
    for name in SCHEMAS:
        table = pq.read_table(source_dir / f"{name}.parquet")
        for timestamp_col in {"recorded_at", "revised_at", "scored_at"} & set(
            table.column_names
        ):
            table = table.filter(pc.field(timestamp_col) >= start_date)
        pq.write_table(table, target_dir / f"{name}.parquet")
    return str(target_dir)


def _inject_edge_cases(rows: list[dict], schema: pa.Schema, rng: random.Random) -> None:
    fields = [field for field in schema if field.name not in ("row_id", "recorded_at")]
    skewed_values = {field.name: rows[0][field.name] for field in fields}
    for row in rows:
        if rng.random() < 1 / 3:
            row.update(skewed_values)
        for field in fields:
            if rng.random() < 0.03:
                row[field.name] = rng.choice(EDGE_CASE_VALUES[field.type])
        if rng.random() < 0.1:
            row["recorded_at"] = rng.choice(BOUNDARY_TIMES)
        if "row_id" in row and rng.random() < 0.2:
            row["row_id"] = rng.choice([-row["row_id"], row["row_id"] + 2**62])


def _make_extra_rows(
    table_name: str, rows: list[dict], rng: random.Random
) -> list[dict]:
    def make_variants(key: str, overrides: list[dict]) -> list[dict]:
        return [
            {**rng.choice(rows), key: 10**12 + index, **override}
            for index, override in enumerate(overrides)
        ]

    if table_name == "raw_lines":
        lines = [
            {"dataset": dataset, "line_text": text, "line_no": 2}
            for dataset, text in EDGE_CASE_LINES
        ]
        return make_variants("line_id", lines) * 2
    if table_name == "track_files":
        return [
            {"file_name": f"odd-{index}", "file_text": text}
            for index, text in enumerate(EDGE_CASE_GRIDS)
        ]
    if table_name == "machines":
        extremes = [
            dict.fromkeys(("mmin", "mmax", "chmax", "erp"), bound)
            for bound in (INT_MIN, INT_MAX)
        ]
        return make_variants(
            "row_id", [*extremes, {"prp": INT_MIN}, {"myct": 0, "chmin": 0}]
        )
    if table_name == "model_runs":
        run_overrides = [
            {"metric_names": [None, "mse", "accuracy", "r2", "mse"]},
            {"dataset": "fires"},
            {"dataset": "Cars"},
        ]
        rows[1]["model_name"], rows[2]["model_name"] = 'a,"b"\n', ""
        return make_variants("run_id", run_overrides)
    if table_name == "biopsy_revisions":
        tied_revision = {
            "sample_code": 0,
            "change_kind": "set",
            "field_name": "mitoses",
            "revised_at": BOUNDARY_TIMES[0],
        }
        malformed = [
            {"change_kind": "Set"},
            {"field_name": None},
            {"sample_code": None, "change_kind": "remove"},
        ]
        return (
            make_variants(
                "revision_id",
                [
                    *malformed,
                    *[{**tied_revision, "new_value": value} for value in (9, 3, None)],
                ],
            )
            * 2
        )
    if table_name == "predictions":
        class_overrides = [
            {"predicted_class": value} for value in EDGE_CASE_VALUES[pa.string()]
        ]
        value_overrides = [
            {"predicted_value": value} for value in EDGE_CASE_VALUES[pa.float64()]
        ]
        hot_key_overrides = [
            {"run_id": rows[0]["run_id"], "row_id": rows[0]["row_id"]}
        ] * (len(rows) // 2)
        return (
            make_variants(
                "entry_id", (class_overrides + value_overrides) * 3 + hot_key_overrides
            )
            * 2
        )
    return []
