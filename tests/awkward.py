"""A small synthetic station network in which nearly every row covers an edge case.

Numeric values are multiples of a power of two so that means don't depend on floating-point summation order.
"""

import random
from datetime import datetime, timedelta

from meteospark.functions.missing import NULL_STRINGS
from meteospark.schema import CSV_HEADERS, MEASURES
from tests.builders import (
    make_csv_export,
    make_download,
    make_reading,
    format_timestamp,
    utc,
    make_zip,
)

NAN = float("nan")
HUGE_ID = 2**62
BUSY = 20
FROZEN = 21
BLIND = 22
CLOCKLESS = 23
UNLISTED = -24

INVALID_TIMESTAMPS = (
    "2023-02-29 00:00:00.000 +0100",
    "2023-04-31T00:00:00+01:00",
    "2023-01-01 24:00:00.000 +0100",
    "2023-01-01 00:00:60.000 +0100",
    "2023-01-01 00:00:00.000 +1801",
    "2023-01-01T00:00:00-01:60",
    "2023-01-01T00:00:00+0100",
    "2023-01-01T00:00:00Z",
    "2023-01-01 00:00:00 +0100",
    "2023-01-01 00:00:00.000 +0100\n",
    " 2023-01-01 00:00:00.000 +0100",
    "２０２３-01-01 00:00:00.000 +0100",
    "0000-01-01 00:00:00.000 +0000",
    "2023-01-01",
    "soon",
)
_OFFSETS = (0, 60, 120, -210, 345, 1080, -1080)
_PRECIP_TYPES = (
    "rain",
    "rain",
    "rain",
    "snow",
    "snow",
    "Rain",
    "rain ",
    "grêle",
    "grêle",
    "NA",
    "",
    None,
)
_NOTES = (None,) * 12 + (
    "null",
    'said "dry", left',
    "two\r\nlines",
    "back\\slash",
    "雪",
    " ",
)


def network() -> dict[str, list[dict]]:
    """Generate the rows of all six input tables, keyed by table name."""
    rng = random.Random(7)
    history = _generate_history(rng)
    observations = [row for _, row in history] + _generate_undated_rows(rng)
    rng.shuffle(observations)
    return {
        "observations": [
            row | {"row_seq": 3 * index - 50} for index, row in enumerate(observations)
        ],
        "live_readings": _generate_live_readings(rng, history),
        "corrections": _generate_corrections(rng, history),
        "downloads": _generate_downloads(rng, history),
        "stations": _generate_stations(),
        "zone_bounds": _generate_zone_bounds(),
    }


def _generate_row(
    rng: random.Random,
    station_id: int,
    instant: datetime,
    temperature_offset: float = 0,
) -> dict:
    temperature = (
        temperature_offset + rng.randint(0, 40) / 4 + rng.choice((0,) * 30 + (-16, 16))
    )
    row = {
        "station_id": station_id,
        "ts_text": format_timestamp(
            instant,
            rng.choice(_OFFSETS),
            iso=not instant.microsecond and rng.random() < 0.3,
        ),
        "precip_type": rng.choice(_PRECIP_TYPES),
        "temperature_c": temperature,
        "apparent_temperature_c": temperature - rng.randint(0, 8) / 2,
        "humidity": rng.randint(0, 16) / 16,
        "wind_speed_kmh": rng.choice((0.0, -0.0, 0.0, 4.0, 30.0, 61.5, 62.0, 130.0)),
        "visibility_km": rng.randint(1, 16) * 1.0,
        "pressure_millibars": rng.choice((1000.0, 1000.0, 1000.5)),
        "note": rng.choice(_NOTES),
    }
    missing_columns = [
        name
        for name in MEASURES
        if rng.random() < (0.002 if name == "apparent_temperature_c" else 0.08)
    ]
    return row | {name: rng.choice((None, NAN)) for name in missing_columns}


def _generate_history(rng: random.Random) -> list[tuple[datetime, dict]]:
    history = []

    def add_reading(
        station_id: int, instant: datetime, temperature_offset: float = 0, **overrides
    ) -> None:
        history.append(
            (
                instant,
                _generate_row(rng, station_id, instant, temperature_offset) | overrides,
            )
        )

    start = utc("2023-09-20")
    for day in range(400):
        instant = start + timedelta(days=day, hours=12)
        history.append(
            (
                instant,
                make_reading(instant, station_id=HUGE_ID, temperature_c=6.0 + day % 5),
            )
        )
    for station_id in range(1, 9):
        for step in range(2 * 75):
            anomaly_c = (
                22
                if 40 <= step < 52
                else -24 if 90 <= step + 4 * station_id < 102 else 0
            )
            add_reading(
                station_id,
                start + timedelta(days=70, hours=12 * step),
                anomaly_c + (4 if station_id == 2 and step > 70 else 0),
            )
    event_time = utc("2024-06-29 22:00")
    for _ in range(300):
        event_time += timedelta(
            milliseconds=rng.choice(
                (1, 999, 60_000, 120_000, 120_001, 3_600_000, 43_200_000 // 4)
            )
        )
        add_reading(BUSY, event_time)
    for hour in range(0, 200, 5):
        instant = utc("2024-02-26") + timedelta(hours=hour)
        history.append(
            (
                instant,
                make_reading(
                    instant, station_id=FROZEN, humidity=None if hour % 3 else 0.5
                ),
            )
        )
        add_reading(BLIND, instant, temperature_c=None, precip_type=None)
        add_reading(UNLISTED, instant + timedelta(hours=hour * hour // 100))
    add_reading(
        7,
        utc("2023-12-30 03:00"),
        temperature_c=-127.0,
        humidity=1.5,
        wind_speed_kmh=-1.0,
    )
    add_reading(8, utc("2023-12-30 03:00"), temperature_c=50.0, humidity=1.0)
    for instant, row in rng.sample(history[400:], 200):
        history.append(
            (instant, rng.choice((row, _generate_row(rng, row["station_id"], instant))))
        )
    fahrenheit_instant = utc("2024-03-20 12:00")
    history.append(
        (
            fahrenheit_instant,
            make_reading(fahrenheit_instant, station_id=FROZEN, temperature_c=50.0),
        )
    )
    return history


def _generate_undated_rows(rng: random.Random) -> list[dict]:
    ts_texts = (None, *NULL_STRINGS, *INVALID_TIMESTAMPS)
    return [
        _generate_row(rng, rng.choice((1, CLOCKLESS)), utc("2024-01-01"))
        | {"ts_text": text}
        for text in ts_texts
    ]


def _generate_live_readings(
    rng: random.Random, history: list[tuple[datetime, dict]]
) -> list[dict]:
    keys = [
        (row["station_id"], instant)
        for instant, row in history
        if instant.date().isoformat() == "2023-12-31"
    ]
    keys += [
        (s, utc("2023-12-29") + timedelta(hours=rng.randrange(0, 150, 3)))
        for s in (1, 2, 5, UNLISTED) * 40
    ]
    keys += [
        (BUSY, utc("2024-01-01") + timedelta(milliseconds=rng.randint(-5, 5)))
        for _ in range(30)
    ]
    delays_seconds = (
        -60,
        0,
        0.5,
        3600,
        3600.000001,
        6 * 3600,
        6 * 3600 + 0.000001,
        3 * 3600,
        72 * 3600,
    )
    messages = [
        _generate_row(rng, station_id, instant, rng.choice((0, 0, 15)))
        | {"received_at": instant + timedelta(seconds=rng.choice(delays_seconds))}
        for station_id, instant in keys
    ]
    messages += [
        row | {"received_at": utc("2024-01-01")} for row in _generate_undated_rows(rng)
    ]
    messages.append(
        {
            "station_id": BLIND,
            "ts_text": format_timestamp(utc("2024-01-02")),
            "received_at": utc("2024-01-02"),
        }
    )
    return _add_ids_and_duplicates(rng, messages, "message_id")


def _generate_corrections(
    rng: random.Random, history: list[tuple[datetime, dict]]
) -> list[dict]:
    keys = [(row["station_id"], instant) for instant, row in rng.sample(history, 80)]
    keys += [
        (99, utc("2024-03-31 23:00")),
        (99, utc("2022-12-31 23:00")),
        (1, utc("2024-01-01 00:00:00.001")),
    ]
    rows = [
        _generate_row(rng, station_id, instant) for station_id, instant in keys * 3
    ] + _generate_undated_rows(rng)
    for row in rows:
        row |= {
            "issued_at": utc("2025-01-01") + timedelta(days=rng.randint(0, 3)),
            "withdrawn": rng.random() < 0.4,
        }
    return _add_ids_and_duplicates(rng, rows, "correction_id")


def _add_ids_and_duplicates(
    rng: random.Random, rows: list[dict], id_column: str
) -> list[dict]:
    rng.shuffle(rows)
    rows = [row | {id_column: row_id} for row_id, row in enumerate(rows, -5)]
    return rows + rng.choices(rows, k=40)


def _generate_downloads(
    rng: random.Random, history: list[tuple[datetime, dict]]
) -> list[dict]:
    rows = [row for _, row in history if row["station_id"] == 1]
    modified_rows = [row | {"temperature_c": 1.0} for row in rows[10:20]]
    csv_bytes = make_csv_export([*rows[:40], make_reading(None)])
    shuffled_headers = [*rng.sample(list(CSV_HEADERS)[:-1], 8), "Remark"]
    zip_bytes = make_zip(
        {
            "é/b.csv": make_csv_export(modified_rows),
            "z.csv": make_csv_export(rows[15:60], shuffled_headers),
            "a.txt": b"\xff",
        }
    )
    return [
        make_download(csv_bytes),
        make_download(csv_bytes, file_name="copy.zip", fetched_at=utc("2025-01-02")),
        make_download(csv_bytes, station_id=2),
        make_download(
            b"\xef\xbb\xbf\r\n" + make_csv_export(modified_rows, line_end="\r\n\r\n"),
            fetched_at=utc("2025-01-03"),
        ),
        make_download(zip_bytes, file_name="archive.csv", fetched_at=utc("2025-01-03")),
        make_download(make_zip({"readme.txt": b"no data"}), file_name="nothing.zip"),
        make_download(make_csv_export([]), file_name="header.csv"),
        make_download(make_csv_export([make_reading(None)]), station_id=CLOCKLESS),
        # Deliberately corrupted files.
        make_download(None, fetched_at=utc("2025-01-04")),
        make_download(b""),
        make_download(b""),
        make_download(zip_bytes[:-30]),
        make_download(csv_bytes.decode().encode("utf-16")),
        make_download(csv_bytes + b'"never closed'),
        make_download(csv_bytes + b"too,few\n"),
        make_download(make_csv_export([make_reading("2024-01-01", humidity="0,5")])),
        make_download(
            make_csv_export([make_reading(None, ts_text="soon")]),
            fetched_at=utc("2025-01-05"),
        ),
        make_download(make_csv_export(rows[:3], list(CSV_HEADERS)[1:])),
    ]


def _generate_stations() -> list[dict]:
    columns = (
        "station_id",
        "climate_zone",
        "latitude",
        "longitude",
        "interval_minutes",
    )
    stations = [
        (1, "cape", -41.0, 179.5, 720),
        (2, "cape", -41.0, -179.5, 359),
        (3, "cape", -41.0, 180.0, 360),
        (4, "cape", -41.0, -180.0, 0),
        (5, "Cape", -40.0, 178.0, -5),
        (6, None, -39.0, 176.0, None),
        (7, "unknown", -43.5, 173.0, 2**31 - 1),
        (8, "cape", -999.0, 0.0, 60),
        (9, "cape", -41.0, 179.5, 60),
        (BUSY, "pole", 90.0, 10.0, 1),
        (FROZEN, "pole", 90.0, -170.0, 300),
        (BLIND, "pole", NAN, 0.0, 300),
        (HUGE_ID, "cape", -42.0, None, 1440),
    ]
    return [dict(zip(columns, station)) for station in stations]


def _generate_zone_bounds() -> list[dict]:
    columns = ("climate_zone", "month_of_year", "lo_c", "hi_c")
    bounds = [
        ("cape", 12, -1.0, 1.0),
        ("cape", 12, 2.0, None),
        ("cape", 1, -5.0, 8.0),
        ("Cape", 1, NAN, 9.0),
        ("pole", 2, 10.0, 10.0),
        ("pole", 7, 8.0, 2.0),
        ("pole", 13, 0.0, 0.0),
        ("nowhere", 1, 0.0, 0.0),
    ]
    return [dict(zip(columns, bound)) for bound in bounds]
