"""Builders for small test datasets. All IDs, payloads and documents are synthetic, and many are deliberately malformed."""

import json
import math
import random
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from furrow.families import CLIMATE, FAMILIES, GAS, SOIL, Family

NAN, INF = math.nan, math.inf
START = datetime(2025, 4, 11)

_TEXT = pa.string()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_TIME = pa.timestamp("us", UTC)
_ZONE_FIELDS = {
    "zone_code": _LONG,
    "zone_name": _TEXT,
    "latitude": _DOUBLE,
    "longitude": _DOUBLE,
    "sensor_type": _TEXT,
}
_RECORD_FIELDS = {
    "msg_offset": _LONG,
    "msg_partition": _LONG,
    "msg_key": _TEXT,
    "payload": pa.binary(),
    "record_time": _TIME,
}
_TABLE_SCHEMAS = {
    "known_sensors": {"wire_id": _TEXT, "sensor_id": _TEXT},
    "zone_registry": {"doc_id": _LONG, "json_text": _TEXT},
    "outgoing_readings": {
        "reading_id": _LONG,
        "topic": _TEXT,
        "wire_id": _TEXT,
        "first_measure": _DOUBLE,
        "second_measure": _DOUBLE,
        "read_time": _TIME,
    },
    **{
        f"{family.topic}_messages": {**_RECORD_FIELDS, "batch_no": pa.int32()}
        for family in FAMILIES
    },
    **{
        f"{family.topic}_history": {
            "sensor_id": _TEXT,
            "event_time": _TIME,
            **dict.fromkeys(family.measure_names, _DOUBLE),
            **_ZONE_FIELDS,
        }
        for family in FAMILIES
    },
}

_SENSORS = {CLIMATE: range(1, 10), GAS: (9, 10, 11, 12), SOIL: (13, 14, 15, 16)}
_EDGE_CASE_VALUES = (NAN, INF, -INF, -999.0, 65535.0, -0.0, 0.0, 60.0, 100.0)


def at(time_of_day: str, day_offset: int = 0) -> datetime:
    """Return the timestamp for ``time_of_day`` (e.g. "10:05"), ``day_offset`` days after ``START``."""
    hours, minutes = map(int, time_of_day.split(":"))
    return START + timedelta(days=day_offset, hours=hours, minutes=minutes)


def write_fleet(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write the tables as Parquet and return the directory. Omitted tables are empty, and rows may omit trailing nulls."""
    for name, columns in _TABLE_SCHEMAS.items():
        _write_parquet(folder / f"{name}.parquet", columns, tables.get(name, ()))
    return str(folder)


def write_delivery(
    folder: str, first_offset: int, records: Iterable[tuple[str | None, datetime]]
) -> None:
    """Write one batch of a file-backed topic from (payload, record time) pairs."""
    rows = [
        (offset, 0, None, text, time)
        for offset, (text, time) in enumerate(records, first_offset)
    ]
    _write_parquet(Path(folder) / "records.parquet", _RECORD_FIELDS, rows)


def known_sensors(count: int) -> list[tuple]:
    return [(f"sensor{n}", f"Sensor{n}") for n in range(1, count + 1)]


def make_listing(
    n: int,
    latitude: float | None = 40.0,
    longitude: float | None = -3.0,
    sensor_type: str | None = "CO2",
) -> dict:
    return {
        "id": n,
        "nombre": f"Sensor{n}",
        "latitud": latitude,
        "longitud": longitude,
        "tipo": sensor_type,
    }


def document(zones: dict[int | None, list | None]) -> str:
    entries = [
        {"id": code, "nombre": f"Zone {code}", "sensores": sensors}
        for code, sensors in zones.items()
    ]
    return json.dumps({"zonas": entries}, indent=2)


def write_edge_case_fleet(folder: Path) -> str:
    """Write a fleet dataset with ties, duplicates, nulls, late and malformed rows, and skew towards one sensor.

    Timestamps are aligned to five-minute intervals so that readings fall exactly on window boundaries and thresholds.
    """
    rng = random.Random(7)
    tables = {
        "known_sensors": known_sensors(18),
        "zone_registry": enumerate(_make_registry_documents()),
    }
    for family in FAMILIES:
        tables[f"{family.topic}_history"] = list(_history(family, rng))
        tables[f"{family.topic}_messages"] = list(_messages(family, rng))
    return write_fleet(folder, outgoing_readings=_generate_outgoing_rows(rng), **tables)


def _write_parquet(path: Path, columns: dict, rows: Iterable[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        ),
        path,
    )


def _make_sensor_listing(n: int) -> dict:
    sensor_type = next(
        (family.sensor_type for family in FAMILIES if n in _SENSORS[family]), None
    )
    return make_listing(
        n, 40 + 0.0007 * (n // 2) ** 1.5, -3 + 0.0004 * (n // 2 % 3), sensor_type
    )


def _make_registry_documents() -> list[str | None]:
    valid_doc = document(
        {
            code: [
                _make_sensor_listing(n)
                for n in range(1, 18)
                if n % 2 == code % 2 and n != 8
            ]
            for code in (1, 2)
        }
    )
    unnamed_sensor = {**make_listing(30), "nombre": None}
    unknown_sensor = {**make_listing(31), "nombre": "Unknown"}
    invalid_listings = [
        None,
        unnamed_sensor,
        unknown_sensor,
        unknown_sensor,
        make_listing(32, 0, 0),
        make_listing(33, 91),
        make_listing(34, None, None, None),
    ]
    boundary_listings = [
        make_listing(35, 10, 179.9996),
        make_listing(36, 10, -179.9995),
        make_listing(37, 89.9999, 0),
        make_listing(38, 89.9995, 180),
    ]
    conflicting_doc = document(
        {
            3: [_make_sensor_listing(3), make_listing(13, 39.9)],
            None: [make_listing(10, 40.5)],
            4: [],
            5: None,
        }
    )
    malformed_docs = [
        None,
        "",
        " ",
        "[]",
        "{}",
        "null",
        '{"zonas": null}',
        '{"zonas": [null]}',
        valid_doc[:-9],
        valid_doc + "}",
    ]
    return [
        valid_doc,
        conflicting_doc,
        conflicting_doc,
        document({6: invalid_listings, 7: boundary_listings}),
        *malformed_docs,
    ]


def _generate_values(
    family: Family, n: int, time: datetime, rng: random.Random
) -> list[float]:
    hours = (time - START) / timedelta(hours=1)
    daily_cycle = math.sin(hours * math.pi / 12)
    if family == CLIMATE:
        is_stuck = n in (1, 4) and hours % 48 < 9
        values = [
            (
                5.0
                if is_stuck
                else round(4 + n / 2 + 7 * daily_cycle + rng.gauss(0, 0.4), 1)
            ),
            round(80 - 19 * daily_cycle + n),
        ]
    elif family == GAS:
        values = [round(900 + 200 * daily_cycle + rng.gauss(0, 60), -2)]
    else:
        values = [round(36 - (hours + 3 * n) % 20)]
    return [
        rng.choice(_EDGE_CASE_VALUES) if rng.random() < 0.02 else float(value)
        for value in values
    ]


def _generate_timestamps(
    n: int, start: datetime, end: datetime, rng: random.Random
) -> Iterator[datetime]:
    interval_minutes = 5 if n == 1 else 15 * (n % 3 + 1)
    while start < end:
        yield start
        start += timedelta(
            minutes=(
                rng.choice((60, 120, 125, 180, 360, 365, 1800))
                if rng.random() < 0.02
                else interval_minutes
            )
        )


def _history(family: Family, rng: random.Random) -> Iterator[tuple]:
    for n in _SENSORS[family]:
        listing = _make_sensor_listing(n)
        for time in _generate_timestamps(n, at("00:00", -9), at("01:00"), rng):
            is_relocated = n == 5 and at("00:00", -5) <= time < at("00:00", -3)
            code = 2 if is_relocated else 2 - n % 2
            zone = (
                ()
                if n == 8
                else (
                    code,
                    f"Zone {code}",
                    listing["latitud"],
                    listing["longitud"],
                    listing["tipo"],
                )
            )
            if family.device_clock and rng.random() < 0.005:
                time = time.replace(year=2000)
            row = (f"Sensor{n}", time, *_generate_values(family, n, time, rng), *zone)
            yield from [row] * rng.choice((1, 1, 1, 1, 1, 1, 2, 3))
            if rng.random() < 0.05:
                yield rng.choice(
                    (
                        row[:2],
                        row[:3],
                        (
                            *row[:2],
                            *_generate_values(family, n, time, rng),
                            3,
                            None,
                            0.0,
                            0.0,
                        ),
                    )
                )


def _mutate_payload(text: str, rng: random.Random) -> bytes | None:
    wire_id, _, rest = text.partition(",")
    fields = text.rpartition(",")[0]
    times = (
        "2025-02-30 00:00:00",
        "2025-4-11 3:4:5",
        "2025-04-11T03:04:05",
        "1969-12-31 23:59:59.999999999",
        "never",
    )
    unknown_ids = (
        "rogue",
        "rogue",
        wire_id.upper(),
        f" {wire_id}",
        f"\N{BYTE ORDER MARK}{wire_id}",
        "sénsor",
    )
    variants = [
        *(
            "",
            ",,,",
            wire_id,
            fields,
            text + ",,",
            text + ",x",
            text + "\r\n",
            text + text,
            "," + rest,
        ),
        *(f"{unknown_id},{rest}" for unknown_id in unknown_ids),
        *(
            f"{wire_id},{number},{rest.partition(',')[2]}"
            for number in ("nan", "", " 2e1 ", "21.5f", "n/a", "1,5")
        ),
        *(f"{fields},{time}" for time in times),
    ]
    return rng.choice([None, *(variant.encode() for variant in variants)])


def _messages(family: Family, rng: random.Random) -> Iterator[tuple]:
    records = []
    for n in _SENSORS[family]:
        for time in _generate_timestamps(n, START, at("06:00", 1), rng):
            for delay in rng.choice(([0], [0], [0], [0], [0, 0], [0, 6], [0, 6, 6])):
                if delay == 0:
                    measures = ",".join(
                        map(json.dumps, _generate_values(family, n, time, rng))
                    )
                    text = f"sensor{n},{measures},{time - timedelta(minutes=10 * (n % 5 == 1))}"
                    payload = (
                        _mutate_payload(text, rng)
                        if rng.random() < 0.2
                        else text.encode()
                    )
                batch_index = (time - START) // timedelta(minutes=370) + rng.choice(
                    [0] * 12 + [1, 3]
                )
                records.append(
                    (
                        (-1, 0, 2, 3, 7)[min(batch_index, 4)],
                        time + timedelta(seconds=delay),
                        n,
                        payload,
                    )
                )
    offsets = [0, 2**18 - 20, 2**40]
    for batch_no, time, n, payload in sorted(records, key=lambda record: record[:2]):
        offsets[n % 3] += rng.choice([1] * 9 + [4])
        yield offsets[n % 3], n % 3, None, payload, time, batch_no


def _generate_outgoing_rows(rng: random.Random) -> Iterator[tuple]:
    topics = [*(family.topic for family in FAMILIES)] * 3 + ["CO2", None]
    wire_ids = ["sensor1", "sensor2", "sensor3", "rogue", "sensor1,5", "", None]
    values = [
        *_EDGE_CASE_VALUES,
        21.5,
        0.1 + 0.2,
        1e7,
        9999999.0,
        0.001,
        2.5e-4,
        2e23,
        None,
    ]
    times = [
        *(START + timedelta(microseconds=n) for n in (0, 1, 250_000, 10_000_000)),
        datetime(1969, 12, 31),
        None,
    ]
    for reading_id in range(300):
        row = (reading_id, *map(rng.choice, (topics, wire_ids, values, values, times)))
        yield from [row] * rng.choice((1, 1, 2))
