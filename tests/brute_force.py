"""Single-machine reference implementations of queries that cannot be expressed as one SQL statement."""

import csv
import io
import math
import re
import zipfile
from collections.abc import Callable
from datetime import datetime, timedelta
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa

from meteospark.definitions import resolve_definition, with_definitions
from meteospark.functions.missing import NULL_STRINGS
from meteospark.schema import CSV_HEADERS, MEASURES, READING_SCHEMA, REQUIRED_HEADERS
from tests.builders import make_arrow_table
from tests.compare import run_sql


def sql_to_pandas(data_dir: str, statement: str) -> pd.DataFrame:
    return run_sql(data_dir, with_definitions(statement)).to_pandas()


def parse_time_text(text: str) -> datetime | None:
    format_mask = re.sub("[0-9]", "9", text).replace("-", "+")
    if format_mask not in (
        "9999+99+99 99:99:99.999 +9999",
        "9999+99+99T99:99:99+99:99",
    ):
        return None
    try:
        parsed = datetime.strptime(
            text, "%Y-%m-%dT%H:%M:%S%z" if "T" in text else "%Y-%m-%d %H:%M:%S.%f %z"
        )
    except ValueError:
        return None
    return parsed if abs(parsed.utcoffset()) <= timedelta(hours=18) else None


def parse_download(content: bytes | None) -> tuple[str, list[dict]]:
    """Parse a download and return its status and records. The records are empty unless the status is 'ok'."""
    try:
        members = {"": content}
        if content.startswith(b"PK"):
            archive = zipfile.ZipFile(io.BytesIO(content))
            members = {
                name: archive.read(name)
                for name in archive.namelist()
                if name.endswith(".csv")
            }
        texts = {name: member.decode("utf-8-sig") for name, member in members.items()}
    except (AttributeError, zipfile.BadZipFile, UnicodeDecodeError):
        return "unreadable", []
    readers = {
        name: filter(None, csv.reader(io.StringIO(text, newline=""), strict=True))
        for name, text in texts.items()
    }
    headers = {name: next(reader, []) for name, reader in readers.items()}
    if any(
        column not in header
        for header in headers.values()
        for column in REQUIRED_HEADERS
    ):
        return "missing_column", []
    try:
        return "ok", [
            {"member": name, "record_no": record_no}
            | _cast_record(dict(zip(headers[name], fields, strict=True)))
            for name, reader in readers.items()
            for record_no, fields in enumerate(reader, 1)
        ]
    except (csv.Error, ValueError):
        return "bad_record", []


def _cast_record(fields: dict[str, str]) -> dict:
    record = {
        name: fields[header]
        for header, name in CSV_HEADERS.items()
        if fields.get(header, "") not in NULL_STRINGS
    }
    if "ts_text" in record and not parse_time_text(record["ts_text"]):
        raise ValueError(record["ts_text"])
    return {
        name: float(value) if name in MEASURES else value
        for name, value in record.items()
    }


def _load_parsed_downloads(data_dir: str) -> list[dict]:
    downloads = run_sql(
        data_dir, "SELECT * FROM downloads ORDER BY download_id"
    ).to_pylist()
    return [
        row | dict(zip(("status", "records"), parse_download(row["file_bytes"])))
        for row in downloads
    ]


def read_downloads(data_dir: str) -> pa.Table:
    records = (
        row | record
        for row in _load_parsed_downloads(data_dir)
        for record in row["records"]
    )
    schema = f"download_id BIGINT, member STRING, record_no BIGINT, station_id BIGINT, {READING_SCHEMA}"
    return make_arrow_table(records, schema)


def download_audit(data_dir: str) -> list[tuple]:
    downloads = _load_parsed_downloads(data_dir)
    audit_rows = []
    for row in downloads:
        content, is_valid = row["file_bytes"], row["status"] == "ok"
        station_downloads = [
            other for other in downloads if other["station_id"] == row["station_id"]
        ]
        first_copy_id = min(
            other["download_id"]
            for other in station_downloads
            if other["file_bytes"] == content
        )
        valid_fetches = [
            o
            for o in station_downloads
            if o["file_name"] == row["file_name"] and o["status"] == "ok"
        ]
        audit_rows.append(
            (
                row["download_id"],
                row["station_id"],
                row["status"],
                content is not None and content[:2] == b"PK",
                len(row["records"]) if is_valid else None,
                (
                    first_copy_id
                    if content is not None and first_copy_id < row["download_id"]
                    else None
                ),
                is_valid
                and row
                is max(
                    valid_fetches,
                    key=lambda fetch: (fetch["fetched_at"], fetch["download_id"]),
                ),
            )
        )
    return audit_rows


def _query_records(data_dir: str, statement: str, **overrides: str) -> pa.Table:
    return run_sql(
        data_dir,
        with_definitions(statement, **overrides),
        records=read_downloads(data_dir),
    )


def refresh_from_downloads(data_dir: str) -> pa.Table:
    latest_download_ids = [row[0] for row in download_audit(data_dir) if row[-1]]
    observations_sql = f"SELECT 0 AS row_seq, * FROM records WHERE download_id IN {latest_download_ids}"
    return _query_records(
        data_dir, "SELECT * FROM refresh_weather_tables", observations=observations_sql
    )


def reconcile_downloads(data_dir: str) -> pa.Table:
    values_sql = f"(precip_type, {', '.join(MEASURES)})"
    return _query_records(
        data_dir,
        f"""
        SELECT station_id, count(*) FILTER (in_history AND in_downloads AND a IS NOT DISTINCT FROM b) AS equal_readings,
               count(*) FILTER (in_history AND in_downloads AND a IS DISTINCT FROM b) AS differing_readings,
               count(*) FILTER (in_downloads IS NULL) AS only_history,
               count(*) FILTER (in_history IS NULL) AS only_downloads
        FROM (SELECT station_id, instant, true AS in_history, {values_sql} AS a FROM latest_observations)
        FULL JOIN (SELECT station_id, instant, true AS in_downloads, {values_sql} AS b
                   FROM typed_records JOIN downloads USING (download_id, station_id) WHERE dated
                   QUALIFY row_number() OVER (PARTITION BY station_id, instant
                     ORDER BY fetched_at DESC, download_id DESC, member DESC, record_no DESC) = 1)
        USING (station_id, instant) GROUP BY station_id
        """,
    )


def consolidated_station_record(data_dir: str) -> pa.Table:
    columns_sql = (
        f"station_id, instant, formatted_date, {', '.join(CSV_HEADERS.values())}"
    )
    deduplicated_readings = _query_records(
        data_dir,
        f"""
        SELECT *, (abs(temperature_c) > 50 OR humidity NOT BETWEEN 0 AND 1 OR wind_speed_kmh < 0) IS TRUE AS bad
        FROM (
          SELECT 1 AS source, withdrawn, {columns_sql} FROM latest_corrections
          UNION ALL BY NAME SELECT 2 AS source, {columns_sql} FROM latest_observations
          UNION ALL BY NAME SELECT 3 AS source, fetched_at, download_id AS id, member, record_no, {columns_sql}
            FROM typed_records JOIN downloads USING (download_id, station_id) WHERE dated
          UNION ALL BY NAME SELECT 4 AS source, message_id AS id, {columns_sql} FROM dated_messages)
        QUALIFY withdrawn IS NOT TRUE AND 1 = row_number() OVER (
          PARTITION BY station_id, instant ORDER BY source, fetched_at DESC, id DESC, member DESC, record_no DESC)
        """,
    )
    ranked_sources = enumerate(["corrections", "history", "downloads", "feed"], 1)
    counts_sql = ", ".join(
        f"count(*) FILTER (source = {rank} AND NOT bad) AS from_{name}"
        for rank, name in ranked_sources
    )
    daily_sql = with_definitions(
        f"""
        SELECT * FROM (
          SELECT station_id, formatted_date, {counts_sql}, count(*) FILTER (bad) AS rejected FROM winners GROUP BY ALL)
        LEFT JOIN station_daily_weather USING (station_id, formatted_date)
        """,
        observations="SELECT 0 AS row_seq, * EXCLUDE (instant, formatted_date) FROM winners WHERE NOT bad",
    )
    return run_sql(data_dir, daily_sql, winners=deduplicated_readings)


def stream_download_ingest(data_dir: str) -> pa.Table:
    return _query_records(
        data_dir,
        """
        SELECT station_id, count(DISTINCT download_id) AS downloads, count(*) AS records,
               count(*) FILTER (NOT dated) AS undated_records, min(instant) AS first_instant,
               max(instant) AS last_instant, avg(temperature_c) AS avg_temperature_c
        FROM typed_records GROUP BY station_id
        """,
    )


def refresh_resume_after_stop(data_dir: str) -> pa.Table:
    feed_overrides = {"observations": "SELECT 0 AS row_seq, * FROM live_readings"}
    num_failures = run_sql(
        data_dir,
        with_definitions(
            "SELECT * FROM validation_report WHERE stops_run", **feed_overrides
        ),
    ).num_rows
    return run_sql(
        data_dir,
        with_definitions(
            "SELECT * FROM refresh_weather_tables",
            **({} if num_failures else feed_overrides),
        ),
    )


def clip(values: list[float]) -> tuple:
    """Apply three-sigma clipping in exact arithmetic.

    Return the number of passes, the retained and discarded counts, the mean, and the lower and upper bounds.
    """
    retained, num_passes = [Fraction(value) for value in values], 0
    while True:
        mean = sum(retained) / len(retained)
        squared_deviations = [(value - mean) ** 2 for value in retained]
        squared_threshold = 9 * sum(squared_deviations) / len(retained)
        inliers = [
            value
            for value, sq_dev in zip(retained, squared_deviations)
            if sq_dev <= squared_threshold
        ]
        if len(inliers) == len(retained):
            threshold = math.sqrt(squared_threshold)
            return (
                num_passes,
                len(retained),
                len(values) - len(retained),
                float(mean),
                mean - threshold,
                mean + threshold,
            )
        retained, num_passes = inliers, num_passes + 1


def clipped_seasonal_bounds(data_dir: str) -> list[tuple]:
    readings_df = sql_to_pandas(
        data_dir, "SELECT * FROM latest_observations WHERE temperature_c IS NOT NULL"
    )
    return [
        (*key, *clip(list(group)))
        for key, group in readings_df.groupby(["station_id", "month"]).temperature_c
    ]


def outlier_events(data_dir: str) -> list[tuple]:
    outliers_df = sql_to_pandas(
        data_dir,
        """
        SELECT station_id, formatted_date, reason, formatted_date - DATE '2000-01-01' AS day,
               floor(latitude / 2) AS y, floor(longitude / 2) AS x
        FROM zone_bound_outliers JOIN located_stations USING (station_id) WHERE reason != 'missing'
        """,
    )
    day_diff, y_diff, x_diff = (
        np.subtract.outer(outliers_df[name].to_numpy(), outliers_df[name].to_numpy())
        for name in ("day", "y", "x")
    )
    same_reason = np.equal.outer(
        outliers_df.reason.to_numpy(), outliers_df.reason.to_numpy()
    )
    adjacency = (
        same_reason
        & (abs(day_diff) <= 1)
        & (abs(y_diff) <= 1)
        & np.isin(x_diff % 180, (0, 1, 179))
    )
    events = []
    unvisited = set(range(len(outliers_df)))
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbours = unvisited.intersection(np.flatnonzero(adjacency[node]))
            unvisited -= neighbours
            component.extend(neighbours)
        event_df = outliers_df.iloc[component]
        start_key = min(zip(event_df.formatted_date, event_df.station_id))
        end_date = event_df.formatted_date.max()
        events.append(
            (
                *start_key,
                end_date,
                event_df.reason.iloc[0],
                event_df.station_id.nunique(),
                len(event_df),
            )
        )
    return events


_PLAUSIBLE_DAYS_SQL = """
    SELECT station_id, formatted_date, climate_zone, avg_temperature_c AS t, month(formatted_date) AS month,
           2 * pi() * (formatted_date - DATE '2023-01-01') / 365.25 AS angle
    FROM station_daily_weather LEFT JOIN stations USING (station_id) WHERE avg_temperature_c BETWEEN -50 AND 50
"""


def station_offsets(data_dir: str) -> list[tuple]:
    daily_df = sql_to_pandas(
        data_dir, f"{_PLAUSIBLE_DAYS_SQL} AND climate_zone IS NOT NULL"
    ).assign(offset=0.0)
    for _ in range(10):
        zone_mean = (
            (daily_df.t - daily_df.offset)
            .groupby([daily_df.climate_zone, daily_df.formatted_date])
            .transform("mean")
        )
        daily_df["offset"] = (
            (daily_df.t - zone_mean).groupby(daily_df.station_id).transform("mean")
        )
    return [
        (*key, len(group), group.offset.iloc[0])
        for key, group in daily_df.groupby(["station_id", "climate_zone"])
    ]


def seasonal_curve_fit(data_dir: str) -> list[tuple]:
    fits = []
    for station_id, daily_df in sql_to_pandas(data_dir, _PLAUSIBLE_DAYS_SQL).groupby(
        "station_id"
    ):
        if daily_df.month.nunique() >= 9:
            design_matrix = np.column_stack(
                [np.ones(len(daily_df)), np.cos(daily_df.angle), np.sin(daily_df.angle)]
            )
            coefficients = np.linalg.lstsq(design_matrix, daily_df.t)[0]
            rmse = math.sqrt(((design_matrix @ coefficients - daily_df.t) ** 2).mean())
            fits.append(
                (
                    station_id,
                    len(daily_df),
                    *coefficients,
                    math.hypot(*coefficients[1:]),
                    rmse,
                )
            )
    return fits


def multivariate_outliers(data_dir: str) -> list[tuple]:
    complete_df = sql_to_pandas(data_dir, "SELECT * FROM latest_observations").dropna(
        subset=list(MEASURES)
    )
    outliers = []
    for station_id, readings_df in complete_df.groupby("station_id"):
        values = readings_df[list(MEASURES)].to_numpy()
        if (
            len(values) >= 100
            and np.ptp(values, axis=0).all()
            and np.linalg.det(np.corrcoef(values.T)) >= 1e-9
        ):
            centred = values - values.mean(axis=0)
            mahalanobis_sq = (
                centred * np.linalg.solve(np.cov(values.T, bias=True), centred.T).T
            ).sum(axis=1)
            scored_rows = zip(readings_df.row_seq, readings_df.instant, mahalanobis_sq)
            outliers += [
                (row_seq, station_id, instant, score)
                for row_seq, instant, score in scored_rows
                if score > 40
            ]
    return outliers


REFERENCE_IMPLEMENTATIONS: dict[str, Callable[[str], pa.Table | list[tuple]]] = {
    implementation.__name__: implementation
    for implementation in (
        read_downloads,
        download_audit,
        refresh_from_downloads,
        reconcile_downloads,
        consolidated_station_record,
        stream_download_ingest,
        refresh_resume_after_stop,
        clipped_seasonal_bounds,
        outlier_events,
        station_offsets,
        seasonal_curve_fit,
        multivariate_outliers,
    )
}


def compute_expected_rows(query_name: str, data_dir: str) -> pa.Table | list[tuple]:
    """Compute a query's expected rows from its reference implementation, falling back to its SQL definition."""
    return (
        REFERENCE_IMPLEMENTATIONS[query_name](data_dir)
        if query_name in REFERENCE_IMPLEMENTATIONS
        else run_sql(data_dir, resolve_definition(query_name))
    )
