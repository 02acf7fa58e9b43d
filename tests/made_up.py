"""Synthetic flights, files and messages for tests, including malformed data."""

import random
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gatecast.dictionary import CSV_HEADER, FIELD_NAMES
from gatecast.sources.tables import SCHEMAS

START = datetime(2009, 1, 1, tzinfo=UTC)

# Includes codes that differ only in case, padding or Unicode form, and two that sort differently in UTF-16.
EDGE_CASE_CODES = [
    "",
    "hub",
    "HUB ",
    "NA",
    "é",
    "é",
    "Ａ",
    "\U0001f6eb",
    "a=b",
    "it's",
]
EDGE_CASE_CODES += ["X\0A", "X\0B"]

EDGE_CASE_NUMBERS = [
    *(
        " 7 ",
        "+7",
        "-0",
        "007",
        "7.0",
        "7.5",
        ".5",
        "5.",
        "7e0",
        "1E2",
        "7min",
        "7d",
        "0x10",
    ),
    *(
        "NA",
        " NA",
        "N/A",
        "NULL",
        "?",
        "NaN",
        "nan",
        "Infinity",
        "-Infinity",
        "inf",
        "",
        " ",
    ),
    *("\t7", "7 7", "-", "1_000", "٧"),
]

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def to_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of ``table_name``, filling missing columns with null."""
    columns = (column.split() for column in SCHEMAS[table_name].split(", "))
    return pa.Table.from_pylist(
        list(rows), pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in columns)
    )


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> None:
    for table_name, rows in tables.items():
        pq.write_table(
            to_arrow_table(table_name, rows), data_dir / f"{table_name}.parquet"
        )


def deliver(data_dir: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Append the rows to the table's directory as a new Parquet file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet",
    )


def to_csv_line(flight: Mapping, **overrides: str) -> str:
    fields = {
        name: "NA" if flight.get(name) is None else str(flight[name])
        for name in FIELD_NAMES
    }
    return ",".join((fields | overrides).values())


def generate_flight(rng: random.Random, gaps: float = 0.02) -> dict:
    """Generate a flight whose arrival delay is a noisy function of its features and origin.

    Each field is set to null with probability ``gaps``.
    """

    def sample_airport() -> str:
        draw = rng.random()
        if draw < 0.34:
            return "HUB"
        if draw < 0.9:
            return rng.choice(["AAA", "BBB", "CCC", "DDD", "EEE"])
        return rng.choice(EDGE_CASE_CODES) if draw < 0.98 else f"R{rng.randrange(60)}"

    origin = sample_airport()
    dest = sample_airport()
    distance = rng.randrange(100, 2500)
    scheduled_dep_time = rng.randrange(5, 23) * 100 + rng.choice([0, 15, 30, 45])
    dep_delay = round(rng.expovariate(1 / 25)) - 10
    taxi_out = rng.randrange(0, 40)
    record = {name: rng.randrange(0, 60) for name in FIELD_NAMES} | {
        "flight_year": rng.choice([1986, 2000, 2004, 2007, 2008, 2008]),
        "flight_month": rng.randrange(0, 14),
        "day_of_month": rng.choice([1, 15, 28, 29, 30, 31, 32]),
        "day_of_week": rng.randrange(0, 9),
        "crs_dep_time": scheduled_dep_time,
        "dep_time": scheduled_dep_time + dep_delay,
        "arr_time": rng.choice([-1, 0, 1259, 1260, 2400, 2401]),
        "crs_arr_time": rng.randrange(0, 2400),
        "unique_carrier": rng.choice(["C1", "C1", "C2", "C3", "c3", ""]),
        "tail_num": rng.choice(["", "", "", "x" * 1200, *(f"T{i}" for i in range(40))]),
        "crs_elapsed_time": 30 + distance // 8 + rng.randrange(10),
        "arr_delay": dep_delay
        + taxi_out
        - 20
        + 6 * (origin == "HUB")
        + rng.randrange(-8, 9),
        "dep_delay": dep_delay,
        "origin": origin,
        "dest": dest,
        "distance": distance,
        "taxi_out": taxi_out if rng.random() < 0.99 else -1,
        "cancelled": rng.choice([0] * 20 + [1, 2]),
        "cancellation_code": rng.choice([None] * 10 + ["A", "D", "E", "a", ""]),
        "diverted": rng.choice([0] * 10 + [1]),
    }
    return {
        name: None if rng.random() < gaps else value for name, value in record.items()
    }


def flights(count: int, seed: int = 1, gaps: float = 0.02) -> list[dict]:
    rng = random.Random(seed)
    records = [generate_flight(rng, gaps) for _ in range(count)]
    return [{"flight_id": i - 5, **records[i - (i % 50 == 49)]} for i in range(count)]


def lines(count: int, seed: int = 2) -> list[dict]:
    rng, csv_lines = random.Random(seed), []
    for _ in range(count):
        field = rng.choice(["arr_delay", "dep_delay", "taxi_out", "distance"])
        overrides = {field: rng.choice(EDGE_CASE_NUMBERS)} if rng.random() < 0.1 else {}
        line = to_csv_line(generate_flight(rng), **overrides)
        malformed = [
            line[: rng.randrange(len(line))],
            line + ",",
            line + ",x,y",
            "",
            "  ",
            CSV_HEADER,
        ]
        csv_lines += [
            rng.choice(malformed) if rng.random() < 0.06 else line
        ] * rng.choice([1] * 30 + [2])
    record = generate_flight(rng, gaps=0)
    csv_lines += [
        to_csv_line(record, flight_num=n)
        for n in ("2147483647", "2147483648", "-2147483648")
    ]
    csv_lines += [to_csv_line(record, air_time="9" * 20), "-- remark --", "," * 28]
    file_names = [rng.choice(["a.csv", "a.csv", "A.csv", "b c.csv"]) for _ in csv_lines]
    return [
        {"line_id": i, "file_name": name, "line_no": i + 1, "line": text}
        for i, (name, text) in enumerate(
            [*zip(file_names, csv_lines, strict=True), ("bare.csv", CSV_HEADER)]
        )
    ]


def revisions(count: int, flight_ids: range, seed: int = 3) -> list[dict]:
    rng, rows = random.Random(seed), []
    for revision_id in range(count):
        is_withdrawn = rng.random() < 0.25
        row = {} if is_withdrawn else generate_flight(rng)
        row |= {
            "revision_id": revision_id,
            "flight_id": (
                flight_ids[0] if rng.random() < 0.33 else rng.choice(flight_ids)
            ),
            "revised_ts": START + timedelta(hours=rng.randrange(4)),
            "withdrawn": is_withdrawn,
        }
        rows += [row] * rng.choice([1, 1, 1, 2])
    rng.shuffle(rows)
    return rows


def generate_feeds(count: int, seed: int = 4) -> tuple[list[dict], list[dict]]:
    """Generate out-of-order departures and arrivals with duplicates, corrections, ties and missing events."""
    rng = random.Random(seed)
    departures = []
    arrivals = []
    for flight_id in range(count):
        takeoff_ts = START + timedelta(minutes=30 * rng.randrange(200))
        record = generate_flight(rng, gaps=0.05) | {
            "flight_id": flight_id,
            "sent_ts": takeoff_ts,
        }
        record["takeoff_ts"] = takeoff_ts if rng.random() < 0.95 else None
        if rng.random() < 0.05:
            record[rng.choice(["origin", "dest"])] = rng.choice(["NEW", "new"])
        departures += [record] * (
            count // 2 if flight_id == 0 else rng.choice([0, *[1] * 8, 2])
        )
        for _ in range(rng.choice([0, 1, 1, 1, 2, 3])):
            message = {
                "message_id": len(arrivals),
                "flight_id": flight_id,
                "sent_ts": takeoff_ts
                + timedelta(hours=rng.choice([-1, 2, 2, 24, 25, 2000])),
                "arr_delay": rng.choice(
                    [None, record["arr_delay"], rng.randrange(-20, 90)]
                ),
            }
            arrivals += [message] * rng.choice([1, 1, 1, 2])
    rng.shuffle(departures)
    rng.shuffle(arrivals)
    return departures, arrivals


def generate_edge_case_tables() -> dict[str, list[dict]]:
    departures, arrivals = generate_feeds(400)
    area_by_airport = {
        "HUB": "North",
        "AAA": "North",
        "BBB": "South",
        "CCC": None,
        "": "Nowhere",
    }
    return {
        "flights": flights(4000),
        "flight_lines": lines(4500),
        "flight_revisions": revisions(400, range(3900, 4100)),
        "departures": departures,
        "arrivals": arrivals,
        "airports": [
            {"airport_code": code, "area": area}
            for code, area in area_by_airport.items()
        ],
    }
