"""Generate a small, densely connected random feed with many edge cases.

All data is synthetic, including the deliberately malformed times and dates.
"""

from __future__ import annotations

import csv
import datetime
import io
import random

from signalbox.schema import TABLES, WEEKDAYS

_BAD_TIMES = [
    None,
    "",
    "xx",
    "-1:30:00",
    " 9:05:00",
    "12:61:00",
    "8h15",
    "１０:20:00",
    "07:00:00\n",
]
_BAD_DATES = [None, "", "20240230", "2024-01-08", " 20240108", "2024011", "00000101"]
_TEXTS = [
    "Harbour",
    "harbour",
    " Harbour",
    'The "Mill", east',
    "two\nlines",
    "a\\",
    "𝔘",
    "ｚ",
    "",
    None,
]
_NUMBERS = [
    "1.0",
    "01",
    "+2",
    " 3 ",
    "1.5",
    "1e2",
    "4,5",
    "n/a",
    "NaN",
    "1e999",
    "9" * 19,
]
_CODES = [None, 0, 0, 1, 1, 2, 9]
_POSITIONS = [(46.5, -27.0)] * 4 + [
    (46.9, -27.3),
    (89.998, 10.0),
    (0.0, 179.998),
    (0.0, -179.999),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for the ten feed tables and ``feed_files``, keyed by table name."""
    rng = random.Random(seed)
    tables = {
        "agency": _generate_agencies(rng),
        "routes": _generate_routes(rng),
        "stops": _generate_stops(rng),
    }
    tables["calendar"], tables["calendar_dates"] = _generate_calendars(rng)
    tables["trips"] = _generate_trips(rng)
    stop_ids = [stop["stop_id"] for stop in tables["stops"]]
    tables["stop_times"] = _generate_stop_times(rng, stop_ids)
    tables["transfers"] = _generate_transfers(rng, tables["stop_times"])
    tables["feed_info"] = [
        {
            "feed_id": f"F{n}",
            "feed_start_date": _random_date(rng),
            "feed_end_date": _random_date(rng),
        }
        for n in range(9)
    ]
    tables["translations"] = _generate_translations(rng, stop_ids)
    delivered_tables = {
        name: _simulate_deliveries(rng, rows) for name, rows in tables.items()
    }
    return {**delivered_tables, "feed_files": _generate_feed_files(rng, tables)}


def _simulate_deliveries(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Add duplicates, updates and nulls, with row IDs independent of delivery and row order."""
    rows = list(rows)
    for row in rng.choices(rows, k=len(rows) // 3 + 3):
        column = rng.choice(list(row))
        rows.append(
            {**row, column: rng.choice([row[column], rng.choice(rows)[column], None])}
        )
    row_ids = rng.sample(range(1, 10 * len(rows)), len(rows))
    return [
        {**row, "row_id": row_id, "delivery_no": rng.choice([1, 1, 1, 2, 3])}
        for row, row_id in zip(rows, row_ids, strict=True)
    ]


def _generate_agencies(rng: random.Random) -> list[dict]:
    ids = ["A1", "a1", "../A 2%", "IDLE", None]
    return [
        {"agency_id": agency_id, "agency_name": rng.choice(_TEXTS)} for agency_id in ids
    ]


def _generate_routes(rng: random.Random) -> list[dict]:
    return [
        {
            "route_id": f"R{n}",
            "agency_id": rng.choice(["A1", "A1", "a1", "../A 2%", "GONE", None]),
            "route_short_name": rng.choice(["IC", "IC", "S1", "BUS 4", "", None]),
            "route_long_name": rng.choice([*_TEXTS, "Omnibus"]),
            "route_type": rng.choice([2, 2, 3, None]),
        }
        for n in range(8)
    ]


def _generate_stops(rng: random.Random) -> list[dict]:
    parents = {
        "S100": None,
        "lone": "",
        "lost": "GONE",
        "self": "self",
        "ring1": "ring2",
    }
    parents |= {
        "ring2": "ring1",
        "to-ring": "ring1",
        "deep1": "100_1",
        "deep2": "deep1",
    }
    for station in range(100, 108):
        parents[f"S{station}"] = None
        parents |= {f"{station}_{platform}": f"S{station}" for platform in range(1, 4)}
    names = {
        "S100": "Quenmarth-Central",
        "S101": "old KWENMART-centraal",
        "S102": "Kwenmart-Centraal",
    }
    rows = []
    for stop_id, parent in parents.items():
        lat, lon = (value + rng.uniform(0, 0.002) for value in rng.choice(_POSITIONS))
        lat, lon = rng.choice(
            [(lat, lon)] * 9 + [(0.0, 0.0), (None, lon), (91.0, lon), (-0.0, 0.0)]
        )
        rows.append(
            {
                "stop_id": stop_id,
                "stop_name": names.get(stop_id) or rng.choice(_TEXTS),
                "stop_lat": lat,
                "stop_lon": lon,
                "location_type": rng.choice([None, 0, 1, 2]),
                "parent_station": parent,
                "wheelchair_boarding": rng.choice([None, "0", "1", "1", "2", " 1"]),
                "platform_code": rng.choice(["1", "01", "2", "3", "4", None]),
            }
        )
    return rows


def _random_date(rng: random.Random) -> str | None:
    if rng.random() < 0.1:
        return rng.choice(_BAD_DATES)
    return f"{datetime.date(2024, 1, 16) + datetime.timedelta(rng.randint(-70, 70)):%Y%m%d}"


def _generate_calendars(rng: random.Random) -> tuple[list[dict], list[dict]]:
    daily = {
        **dict.fromkeys(WEEKDAYS, 1),
        "start_date": "20231220",
        "end_date": "20240305",
    }
    calendar = [{"service_id": "C0", **daily}, {"service_id": "C1", **daily}]
    for n in range(2, 10):
        flags = {day: rng.choice([0, 1, 1, 2, None]) for day in WEEKDAYS}
        calendar.append(
            {
                "service_id": f"C{n}",
                **flags,
                "start_date": _random_date(rng),
                "end_date": _random_date(rng),
            }
        )
    exceptions = [
        {
            "service_id": f"C{rng.randint(2, 13)}",
            "date": _random_date(rng),
            "exception_type": rng.choice([1, 1, 2, 2, 3, None]),
        }
        for _ in range(70)
    ]
    return calendar, [
        *exceptions,
        {"service_id": "C11", "date": "20250701", "exception_type": 1},
    ]


def _generate_trips(rng: random.Random) -> list[dict]:
    return [
        {
            "trip_id": f"T{n}",
            "route_id": f"R{n // 8}" if rng.random() < 0.95 else None,
            "service_id": f"C{rng.choice([0, 1, rng.randint(2, 14)])}",
            "trip_headsign": rng.choice(_TEXTS),
            "direction_id": rng.choice([0, 0, 1, None]),
            "block_id": rng.choice(["B1", "B2", None]),
            "wheelchair_accessible": rng.choice(_CODES),
            "bikes_allowed": rng.choice([*_CODES, -30]),
        }
        for n in range(72)
    ]


def _random_time(rng: random.Random, seconds: int) -> str | None:
    if rng.random() < 0.1:
        return rng.choice(_BAD_TIMES)
    hours = seconds // 3600
    width = rng.choice([1, 2, 2])
    return f"{hours:0{width}}:{seconds // 60 % 60:02}:{seconds % 60:02}"


def _generate_stop_times(rng: random.Random, stop_ids: list[str]) -> list[dict]:
    rows, trip_stop_times = [], []
    for n in range(2, 76):
        if n % 9 != 1:
            hour = rng.choice([7, 7, 8, 9, 11, 23, 23, 47, 95])
            arrival_seconds = hour * 3600 + rng.randrange(0, 3601, 300)
            sequence, trip_stop_times = rng.choice([0, 1, 8, -5, 2**40]), []
            for stop_index in range(rng.choice([1, 3, 5, 8, 14])):
                dwell_seconds = rng.choice([0, 0, 60, 240, 1, -60])
                trip_stop_times.append(
                    {
                        "stop_sequence": sequence,
                        "stop_id": rng.choice(
                            [*stop_ids, *["100_1"] * 15, "GONE", None]
                        ),
                        "arrival_time": _random_time(rng, arrival_seconds),
                        "departure_time": _random_time(
                            rng, arrival_seconds + dwell_seconds
                        ),
                        "stop_headsign": rng.choice(_TEXTS),
                        "pickup_type": rng.choice([None, 0, 0, 0, 1, 2]),
                        "drop_off_type": rng.choice([None, 0, 0, 0, 1, 3]),
                        "shape_dist_traveled": rng.choice([None, stop_index * 2.5]),
                    }
                )
                if rng.random() < 0.1:
                    trip_stop_times[-1].update(arrival_time=None, departure_time=None)
                arrival_seconds += dwell_seconds + rng.choice(
                    [0, 60, 300, 300, 600, 900, -301]
                )
                sequence += rng.choice([1, 1, 7])
        rows += [{"trip_id": f"T{n}", **stop_time} for stop_time in trip_stop_times]
    return rows


def _generate_transfers(rng: random.Random, stop_times: list[dict]) -> list[dict]:
    rows = []
    for arrival in rng.choices(stop_times, k=160):
        same_station = [
            row
            for row in stop_times
            if (row["stop_id"] or "")[:3] == (arrival["stop_id"] or "")[:3]
        ]
        departure = rng.choice(rng.choice([same_station] * 5 + [stop_times]))
        rows.append(
            {
                "from_stop_id": arrival["stop_id"],
                "to_stop_id": departure["stop_id"],
                "from_trip_id": rng.choice([arrival["trip_id"]] * 3 + ["T3", None, ""]),
                "to_trip_id": rng.choice([departure["trip_id"]] * 3 + [None, ""]),
                "transfer_type": rng.choice([None, 0, 1, 2, 3, 4]),
                "min_transfer_time": rng.choice([None, 0, 120, 900]),
            }
        )
    return rows


def _generate_translations(rng: random.Random, stop_ids: list[str]) -> list[dict]:
    return [
        {
            "table_name": rng.choice(["stops"] * 5 + ["routes"]),
            "field_name": "stop_name",
            "record_id": rng.choice([None, rng.choice(stop_ids[:12])]),
            "language": rng.choice(["fr", "FR", "nl", "de"]),
            "field_value": rng.choice([None, rng.choice(_TEXTS)]),
            "translation": rng.choice(_TEXTS),
        }
        for _ in range(80)
    ]


def _generate_feed_files(
    rng: random.Random, tables: dict[str, list[dict]]
) -> list[dict]:
    files = []
    for package_id in rng.sample(range(-5, 100), 24):
        contents = {
            f"{name}.txt": _generate_csv(rng, name, rows)
            for name, rows in tables.items()
        }
        contents["Stops.txt"] = contents["stops.txt"]
        files += [
            (package_id, name, contents[name]) for name in rng.sample(list(contents), 5)
        ]
    files.append((100, "notes.txt", "note\nonly a stray file\n"))
    midnight = datetime.datetime(2024, 1, 10)
    return [
        {
            "file_id": file_id,
            "package_id": package_id,
            "received_at": midnight + datetime.timedelta(hours=rng.randint(-30, 30)),
            "file_name": name,
            "content": content,
        }
        for file_id, (package_id, name, content) in enumerate(files)
    ]


def _generate_csv(rng: random.Random, table_name: str, rows: list[dict]) -> str:
    headers = rng.sample(list(rows[0]), len(rows[0]))
    records = [
        [row[header] for header in headers]
        for row in rng.choices(rows, k=rng.choice([0, 4, 12]))
    ]
    for record in records:
        col_index = rng.randrange(len(headers))
        if (
            isinstance(record[col_index], int | float)
            and headers[col_index] not in TABLES[table_name].required
        ):
            record[col_index] = rng.choice(_NUMBERS)
    records = [
        rng.choice([record] * 40 + [record[:-1], [*record, "surplus"], []])
        for record in records
    ]
    headers[0] = rng.choice([headers[0]] * 15 + [headers[0].upper(), f" {headers[0]}"])

    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    for record in [headers, *records]:
        line_end = rng.choice(["\n", "\r\n"])
        csv.writer(buffer, lineterminator=line_end, quoting=quoting).writerow(record)
    content = buffer.getvalue()
    variants = [
        content.rstrip("\r\n"),
        f"\N{BOM}{content}",
        f"\r\n{content}",
        "",
        "\N{BOM}",
    ]
    return rng.choice([content] * 8 + variants)
