"""Builders for small test tables. All values, including the corrupted ones, are synthetic."""

import csv
import io
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from civicprep.plans.codes import SEVERITY_CODES
from civicprep.plans.exports import HOUSING_HEADER, SHOOTING_HEADER
from civicprep.sources.tables import SCHEMAS, SHOOTING_COLUMNS, VIOLATION_COLUMNS

_TYPED_SCHEMA = "id bigint, amount double, note string, happened timestamp_ntz"
ALL_SCHEMAS = {
    **SCHEMAS,
    "orders": _TYPED_SCHEMA,
    "lineitem": _TYPED_SCHEMA,
    "events": _TYPED_SCHEMA,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
EDGE_CASE_STRINGS = (
    None,
    "",
    " ",
    "\t",
    "(null)",
    "(NULL)",
    " (null)",
    '"',
    '""',
    '"(null)"',
    "É",
    "#",
    "\x00a",
    "a\\",
    "😀,",
)
EDGE_CASE_DATES = (
    "02/30/2020",
    "13/00/2020",
    " \t3/4/2021 9:00",
    "1/2/20",
    "01/02/20201",
    "2020-01-02",
    "٠١/٠٢/٢٠٢٠",
    "n/a",
)
EXTREME_DATES = (
    "1/1/1600",
    "1/0/1600",
    "12/31/9999",
    "12/32/9999",
    "9999/9999/0999",
    "0/0/0000",
)
EDGE_CASE_NUMBERS = (
    "0",
    "NaN",
    "4.07e1",
    "+40.7",
    "40.",
    " 40.70\t",
    "-73.9",
    "40.4",
    "41.0",
    "-74.3",
    "-73.6",
    "9" * 40,
)


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling missing columns with nulls."""
    fields = (column.split() for column in ALL_SCHEMAS[name].split(","))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema((column, _ARROW_TYPES[data_type]) for column, data_type in fields),
    )


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame with the named table's schema, filling missing columns with nulls."""
    return spark.createDataFrame(make_arrow_table(name, rows), ALL_SCHEMAS[name])


def make_delivery_rows(
    lines: Sequence[str], file_name: str = "a.csv", first_pos: int = 0
) -> list[dict]:
    """Convert lines to delivery rows with consecutive positions."""
    return [
        {"line_pos": pos, "file_name": file_name, "line": line}
        for pos, line in enumerate(lines, first_pos)
    ]


def write_input_tables(folder: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write all query input tables as Parquet. Tables missing from ``tables`` are written empty."""
    for name in ALL_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def make_csv_line(values: Iterable) -> str:
    """Format values as one well-formed CSV line."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(values)
    return buffer.getvalue()


def make_housing_line(**overrides: str) -> str:
    """Build a raw housing line that passes cleaning by default, inserting field overrides verbatim."""
    defaults = {
        "violation_id": "1",
        "inspection_date": "01/15/2020",
        "latitude": "40.81",
        "longitude": "-73.92",
    }
    return ",".join((defaults | overrides).get(name, "x") for name in VIOLATION_COLUMNS)


class EdgeCaseDataGenerator:
    """Generate a small dataset with about one edge case in six values and frequent id, location and time collisions."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        violations = [self._violation(violation_id) for violation_id in range(-5, 400)]
        updates = [self._update(update_id) for update_id in range(300)]
        return {
            "violations": self._with_copies(violations),
            "violation_updates": self._with_copies(updates),
            "shootings": self._with_copies([self._victim() for _ in range(400)]),
            "housing_raw": self._delivery(HOUSING_HEADER, self._housing_lines()),
            "shooting_raw": self._delivery(SHOOTING_HEADER, self._shooting_lines()),
            "housing_indexed": self._delivery(
                f"INDEX,{HOUSING_HEADER}", self._numbered(self._housing_lines(True))
            ),
            "shooting_indexed": self._delivery(
                f"INDEX,{SHOOTING_HEADER}", self._numbered(self._shooting_lines())
            ),
            "status_codes": [
                {"status": status, "severity": code}
                for status, code in SEVERITY_CODES.codes.items()
            ],
            "postcode_areas": self._areas(),
            **{name: self._typed_rows() for name in ("orders", "lineitem", "events")},
        }

    def _pick(self, *typical_values, odd: Sequence = ()):
        return self._random.choice(
            (*EDGE_CASE_STRINGS, *odd, *odd)
            if self._random.random() < 0.17
            else typical_values
        )

    def _with_copies(self, rows: list) -> list:
        rows = rows + self._random.choices(rows, k=len(rows) // 5)
        return self._random.sample(rows, len(rows))

    def _date(self, odd: Sequence[str] = EDGE_CASE_DATES) -> str | None:
        day = datetime(self._random.choice((2020, 2020, 2021, 2024)), 1, 1) + timedelta(
            self._random.randrange(90)
        )
        return self._pick(day.strftime("%m/%d/%Y"), odd=odd)

    def _coordinates(self) -> dict:
        latitude = f"{40.7001 + self._random.randrange(12) ** 2 * 0.000173:.6f}"
        longitude = f"{-73.9001 + self._random.randrange(9) ** 2 * 0.000319:.6f}"
        if self._random.random() < 0.05:
            latitude, longitude = longitude, latitude
        return {
            "latitude": self._pick(latitude, odd=EDGE_CASE_NUMBERS),
            "longitude": self._pick(longitude, odd=EDGE_CASE_NUMBERS),
        }

    def _violation(self, violation_id: int) -> dict:
        pick = self._pick
        row = {
            name: (
                self._date(EDGE_CASE_DATES + EXTREME_DATES) if "_date" in name else "x"
            )
            for name in VIOLATION_COLUMNS
        }
        building_id = self._random.choice(
            (None, 0, 0, 0, 0, 0, 0, -7, 2**62, *range(1, 25))
        )
        return (
            row
            | self._coordinates()
            | {
                "violation_id": violation_id,
                "building_id": building_id,
                "registration_id": self._random.choice((None, 0, 5)),
                "borough": pick("NORTH", "North ", "SOUTH"),
                "house_number": self._random.choice(
                    (None, f"{building_id}", f"{building_id}", f"{violation_id % 300}")
                ),
                "street_name": pick(
                    "OAK STREET",
                    "OAK STREET",
                    "oak  st",
                    "ÉLM ROAD",
                    odd=("OAK STRET", "ELM RD"),
                ),
                "postcode": pick("01", "02", " 03", "99"),
                "apartment": pick("1A", "1a", None),
                "violation_class": pick("A", "B", " c ", "I"),
                "description": pick(
                    "MEND THE DOOR",
                    "mend the door ",
                    'PAINT WALL, "REAR"',
                    odd=("LONG, " * 3000,),
                ),
                "current_status": pick(
                    "VIOLATION CLOSED",
                    "Violation Dismissed",
                    "NOV SENT OUT\t",
                    "CIV14 MAILED",
                    "NEW",
                ),
                "violation_status": pick("Open", "Open", "Close", "close ", "Closed"),
                "rent_impairing": pick("Y", "N"),
                "structure_number": self._random.choice(
                    (None, "", f"s{building_id}", f"S{building_id} ")
                ),
            }
        )

    def _update(self, update_id: int) -> dict:
        changed_at = datetime(2025, 4, 1) + timedelta(
            hours=12 * self._random.randrange(12)
        )
        delay = self._random.choice(
            (timedelta(0), timedelta(1), timedelta(1, microseconds=1), timedelta(20))
        )
        return self._violation(self._random.choice((3, 3, 3, 3, *range(385, 410)))) | {
            "update_id": update_id,
            "changed_at": changed_at,
            "received_at": changed_at + delay,
            "withdrawn": self._random.choice((False, False, False, None, True)),
        }

    def _victim(self) -> dict:
        pick, point = self._pick, self._coordinates()
        return (
            dict.fromkeys(SHOOTING_COLUMNS, "x")
            | self._coordinates()
            | {
                "incident_key": self._random.randrange(-3, 150),
                "occur_date": self._date(),
                "occur_time": pick("03:15:00", "24:00:00"),
                "boro": pick("NORTH", "north", "EAST"),
                "place_desc": pick("KIOSK, CORNER", "(null)"),
                "statistical_murder_flag": pick(
                    "true", "false", "FALSE", odd=(" true", "Y")
                ),
                "x_coord_cd": pick("1,006,343", "1006000.5", odd=EDGE_CASE_NUMBERS),
                "y_coord_cd": pick("234,270", "230,000"),
                "lon_lat": pick(
                    f"POINT ({point['longitude']} {point['latitude']})",
                    " point (-73.9 40.7) ",
                ),
            }
        )

    def _housing_lines(self, unquoted: bool = False) -> list[str]:
        rows = [self._violation(violation_id) for violation_id in range(-2, 250)]
        if unquoted:
            return [
                ",".join(
                    str(row[name] or "").replace(",", "") for name in VIOLATION_COLUMNS
                )
                for row in rows
            ]
        return [make_csv_line(row[name] for name in VIOLATION_COLUMNS) for row in rows]

    def _shooting_lines(self) -> list[str]:
        return [
            make_csv_line(map(self._victim().get, SHOOTING_COLUMNS)) for _ in range(250)
        ]

    def _numbered(self, lines: Sequence[str]) -> list[str]:
        edge_case_indexes = ("+5", "-0", " 7", "1" * 19, "INDEX")
        return [
            f"{self._pick(index, odd=edge_case_indexes) or ''},{line}"
            for index, line in enumerate(lines, 1)
        ]

    def _delivery(self, header: str, lines: list[str]) -> list[dict]:
        first_column = header.split(",")[0]
        header_variants = (
            header,
            header + ",Extra",
            BYTE_ORDER_MARK + header,
            first_column,
            first_column + '"x',
        )
        junk_lines = ("", '"', '"""', ",,,", *header_variants)
        corrupted_lines = [BYTE_ORDER_MARK + header]
        for line in self._with_copies(lines):
            split_pos = self._random.randrange(len(line))
            quoted_pos = line.find('"') + 3
            corruptions = (
                [line[:split_pos]],
                [line + ",,surplus"],
                [line + '"'],
                [line.lower(), line],
                [line[:split_pos] + '"' + line[split_pos:]],
                [line[:quoted_pos], line[quoted_pos:]],
                [line[:quoted_pos], "", line[quoted_pos:]],
                [
                    self._random.choice(junk_lines),
                    self._random.choice(junk_lines),
                    line,
                ],
            )
            corrupted_lines += (
                self._random.choice(corruptions)
                if self._random.random() < 0.4
                else [line]
            )
        rows, position = [], -(2**45)
        for index, line in enumerate(corrupted_lines):
            position += self._random.choice((1, 1, 1, 300, 2**21, 2**39))
            rows.append(
                {
                    "line_pos": position,
                    "file_name": f"{'bca'[index * 3 // len(corrupted_lines)]}.csv",
                    "line": line,
                }
            )
        return rows[:1] + self._random.sample(rows[1:], len(rows) - 1)

    @staticmethod
    def _areas() -> list[dict]:
        concave_ring = "-73.91 40.69, -73.88 40.69, -73.88 40.72, -73.8913 40.7021, -73.91 40.72, -73.91 40.69"
        boundaries = {
            "00": "POLYGON ((-75 40, -73 40, -73 42, -75 42))",
            "01": f"POLYGON (({concave_ring}))",
            "02": "POLYGON ((-170 -80, 170 -80, 170 40.71, -170 40.71, -170 -80))",
            "03": None,
            "04": "polygon ((-75 40, -73 40, -73 42, -75 42, -75 40))",
            "05": "POLYGON ((10 10, 11 10, 11 11, 10 10))",
        }
        boroughs = {"01": "North", "02": "SOUTH"}
        return [
            {"postcode": postcode, "borough": boroughs.get(postcode), "boundary": wkt}
            for postcode, wkt in boundaries.items()
        ]

    def _typed_rows(self) -> list[dict]:
        return [
            {
                "id": self._random.randrange(9),
                "amount": self._random.choice(
                    (None, 0.0, -0.0, float("nan"), float("inf"), 0.1)
                ),
                "note": self._pick("a", "A", "a "),
                "happened": self._random.choice(
                    (None, datetime(1969, 12, 31, 23, 59), datetime(2024, 1, 1))
                ),
            }
            for _ in range(60)
        ]
