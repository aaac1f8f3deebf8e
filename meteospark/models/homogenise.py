"""Remove artificial shifts (e.g. from a relocation or a new sensor) from daily station temperatures.

Nearby stations are highly correlated, so their difference series is stable unless one of them has
shifted. A changepoint detected against most of a station's neighbours is attributed to that station.
This follows the pairwise approach of Menne and Williams (2009, Journal of Climate 22).

Each station's series is stored as one row of arrays, bounded in size by the date range. Spark joins
stations to their neighbours' adjusted series on each iteration; only the per-station changepoint
search runs in NumPy.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr, lit, pandas_udf, size

from meteospark.functions.limits import is_plausible
from meteospark.operators.joins import join_lookup
from meteospark.operators.stations import neighbours
from meteospark.workspace import materialize, materialize_with_metrics

NEIGHBOURS = 10
MAX_KM = 1000

# Minimum number of overlapping days on each side of a shift for a neighbour to be used in its estimate.
MIN_DAYS = 20
SEARCH_WINDOW_DAYS = 90
MIN_SHIFT_C = 0.5
MIN_STANDARD_ERRORS = 4.5
DAYS_PER_YEAR = 365.2425

_SHIFTS_SCHEMA = "shift_days ARRAY<INT>, shift_sizes ARRAY<DOUBLE>"


def homogenise_series(daily_df: DataFrame, stations_df: DataFrame) -> DataFrame:
    """Return every plausible station day, adjusted to the level of the station's latest segment."""
    return (
        _detect_shifts_until_converged(daily_df, stations_df)
        .selectExpr(
            "station_id",
            "shift_days",
            "shift_sizes",
            "inline(arrays_zip(days, temperatures)) AS (day, t)",
        )
        .selectExpr(
            "station_id",
            "date_from_unix_date(day) AS formatted_date",
            "t AS avg_temperature_c",
            "size(filter(shift_days, shift_day -> shift_day <= day)) + 1 AS stretch_no",
            f"{_sum_later_shifts_sql('day')} AS adjustment_c",
        )
        .withColumn("homogenised_c", expr("avg_temperature_c + adjustment_c"))
    )


def detect_artificial_shifts(daily_df: DataFrame, stations_df: DataFrame) -> DataFrame:
    """Return the shifts that ``homogenise_series`` removes: the first date at the new level and the shift size."""
    return (
        _detect_shifts_until_converged(daily_df, stations_df)
        .selectExpr(
            "station_id",
            "inline(arrays_zip(shift_days, shift_sizes)) AS (day, shift_c)",
        )
        .selectExpr("station_id", "date_from_unix_date(day) AS shift_date", "shift_c")
    )


def _detect_shifts_until_converged(
    daily_df: DataFrame, stations_df: DataFrame
) -> DataFrame:
    """Return each station's series and shifts, iterating until no new shift is detected.

    A shift can mask one at a neighbouring station, so stations with a newly adjusted neighbour are
    searched again. Shift dates are only ever added, which guarantees termination.
    """
    series_df = materialize(
        daily_df.where(is_plausible("avg_temperature_c"))
        .groupBy("station_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(unix_date(formatted_date) AS day, avg_temperature_c))) AS rows"
            )
        )
        .selectExpr(
            "station_id", "rows.day AS days", "rows.avg_temperature_c AS temperatures"
        )
    )
    eligible_df = stations_df.join(
        series_df.where(f"size(days) >= {2 * MIN_DAYS}"), "station_id", "left_semi"
    )
    pairs_df = materialize(
        neighbours(eligible_df, NEIGHBOURS, MAX_KM).selectExpr(
            "station_id", "explode(neighbour_ids) AS neighbour_id"
        )
    )
    detect_shifts_udf = pandas_udf(_detect_shifts_batch, _SHIFTS_SCHEMA)
    shifts_df = series_df.selectExpr(
        "station_id",
        "CAST(array() AS ARRAY<INT>) AS shift_days",
        "CAST(array() AS ARRAY<DOUBLE>) AS shift_sizes",
    )
    pending_pairs_df, has_changes = pairs_df, True
    while has_changes:
        current_df = series_df.join(shifts_df, "station_id")
        adjusted_df = current_df.selectExpr(
            "station_id AS neighbour_id",
            "days",
            f"zip_with(days, temperatures, (day, t) -> t + {_sum_later_shifts_sql('day')}) AS temperatures",
        )
        neighbour_series_df = (
            join_lookup(pending_pairs_df, adjusted_df, ["neighbour_id"], "inner")
            .groupBy("station_id")
            .agg(expr("collect_list(struct(days, temperatures)) AS around"))
        )
        shifts_col = detect_shifts_udf(
            "days", "temperatures", "shift_days", "around.days", "around.temperatures"
        )
        searched_df = (
            current_df.join(neighbour_series_df, "station_id")
            .select(
                "station_id", size("shift_days").alias("known"), shifts_col.alias("new")
            )
            .selectExpr(
                "station_id", "new.*", "size(new.shift_days) > known AS changed"
            )
        )
        skipped_df = shifts_df.join(
            pending_pairs_df, "station_id", "left_anti"
        ).withColumn("changed", lit(False))
        state_df, has_changes = materialize_with_metrics(
            searched_df.unionByName(skipped_df), count_if("changed")
        )
        changed_df = state_df.where("changed").selectExpr("station_id AS neighbour_id")
        pending_pairs_df = pairs_df.join(
            join_lookup(pairs_df, changed_df, ["neighbour_id"], "left_semi"),
            "station_id",
            "left_semi",
        )
        shifts_df = state_df.drop("changed")
    return series_df.join(shifts_df, "station_id")


def _sum_later_shifts_sql(day_col: str) -> str:
    later_shifts_sql = f"zip_with(shift_days, shift_sizes, (shift_day, size) -> if(shift_day > {day_col}, size, 0))"
    return f"aggregate({later_shifts_sql}, 0D, (total, size) -> total + size)"


def _detect_shifts_batch(*columns: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(
        [_detect_station_shifts(*row) for row in zip(*columns)],
        columns=["shift_days", "shift_sizes"],
    )


def _detect_station_shifts(
    days, temperatures, known_shift_days, neighbour_days, neighbour_temperatures
) -> tuple[list, list]:
    """Greedily add the most significant changepoint until none is left, then estimate the shifts between segments.

    An undetected shift biases the fitted annual harmonic, which can produce spurious changepoints.
    These are pruned by backward elimination.
    """
    differences, noise = _compute_neighbour_differences(
        days, temperatures, neighbour_days, neighbour_temperatures
    )
    indices = np.arange(len(days))
    boundaries = known_boundaries = np.array(
        [0, *np.searchsorted(days, known_shift_days), len(days)]
    )
    while len(noise) > 1:
        segment_ids = np.searchsorted(boundaries, indices, side="right")
        start = np.maximum(indices - SEARCH_WINDOW_DAYS, boundaries[segment_ids - 1])
        end = np.minimum(indices + SEARCH_WINDOW_DAYS, boundaries[segment_ids])
        scores = _score_significance(
            *_estimate_shift_sizes(days, differences, boundaries, start, indices, end),
            noise,
        )
        if scores.max() < MIN_STANDARD_ERRORS:
            break
        boundaries = np.union1d(boundaries, scores.argmax())
    while True:
        sizes, std_errors = _estimate_shift_sizes(
            days,
            differences,
            boundaries,
            boundaries[:-2],
            boundaries[1:-1],
            boundaries[2:],
        )
        scores = np.where(
            np.isin(boundaries[1:-1], known_boundaries),
            np.inf,
            _score_significance(sizes, std_errors, noise),
        )
        if scores.min(initial=np.inf) >= MIN_STANDARD_ERRORS:
            return (
                days[boundaries[1:-1]].tolist(),
                np.mean(_low_high_medians(sizes), axis=0).tolist(),
            )
        boundaries = np.delete(boundaries, scores.argmin() + 1)


def _estimate_shift_sizes(
    days, differences, boundaries, start, split, end
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate, per neighbour, the shift at each ``split`` between ``start`` and ``end``.

    Returns the shift sizes and their standard errors per unit noise. The difference between two stations
    may be seasonal, so each difference series is fitted with an annual harmonic plus one level per
    segment. The shift is the part of the change that the harmonic does not explain.
    """
    angle = 2 * np.pi * days / DAYS_PER_YEAR
    is_present = ~np.isnan(differences)[..., None]
    series = (
        np.stack(
            np.broadcast_arrays(
                np.nan_to_num(differences), np.cos(angle), np.sin(angle)
            ),
            axis=-1,
        )
        * is_present
    )

    def prefix_sum(values):
        return np.pad(values.cumsum(axis=1), ((0, 0), (1, 0), (0, 0)))

    sums = prefix_sum(series)
    counts = prefix_sum(is_present)
    segment_means = np.diff(sums[:, boundaries], axis=1) / np.diff(
        counts[:, boundaries], axis=1
    ).clip(1)
    centred = (series - segment_means.repeat(np.diff(boundaries), axis=1)) * is_present
    harmonics = centred[..., 1:]

    n_before, n_after = (
        counts[:, split] - counts[:, start],
        counts[:, end] - counts[:, split],
    )
    n_before, n_after = (
        np.where(n >= MIN_DAYS, n, np.nan) for n in (n_before, n_after)
    )
    mean_diffs = (sums[:, end] - sums[:, split]) / n_after - (
        sums[:, split] - sums[:, start]
    ) / n_before
    leverage = mean_diffs[..., 1:] @ np.linalg.pinv(harmonics.mT @ harmonics)
    residual = (
        mean_diffs[..., 0] - (leverage @ (harmonics.mT @ centred[..., :1]))[..., 0]
    )
    variance = (1 / n_before + 1 / n_after)[..., 0] - (
        leverage * mean_diffs[..., 1:]
    ).sum(axis=-1)
    # The harmonic absorbs part of any shift that is not yet a segment boundary. This is the fraction that remains.
    residual_fraction = 1 + (leverage * prefix_sum(harmonics)[:, split]).sum(axis=-1)
    residual_fraction = np.where(
        (residual_fraction > 0.01) & (variance > 0), residual_fraction, np.nan
    )
    return residual / residual_fraction, np.sqrt(variance.clip(0)) / residual_fraction


def _score_significance(
    sizes: np.ndarray, std_errors: np.ndarray, noise: np.ndarray
) -> np.ndarray:
    """Return the absolute z-score most usable neighbours reach for each shift, or zero for shifts below ``MIN_SHIFT_C``."""
    return np.where(
        np.abs(_majority_bound(sizes)) >= MIN_SHIFT_C,
        np.abs(_majority_bound(sizes / (std_errors * noise[:, None]))),
        0,
    )


def _compute_neighbour_differences(
    days, temperatures, neighbour_days, neighbour_temperatures
) -> tuple[np.ndarray, np.ndarray]:
    """Return the station-minus-neighbour series (NaN where missing) and noise level for each correlated neighbour."""
    rows, noise_levels = [], []
    for other_days, other_temperatures in zip(neighbour_days, neighbour_temperatures):
        _, station_idx, neighbour_idx = np.intersect1d(
            days, other_days, assume_unique=True, return_indices=True
        )
        if len(station_idx) < 2 * MIN_DAYS:
            continue
        difference = temperatures[station_idx] - other_temperatures[neighbour_idx]
        # The median day-to-day change is robust to shifts and outliers.
        median_abs_change = np.median(np.abs(np.diff(difference)))
        if median_abs_change > np.median(np.abs(np.diff(temperatures[station_idx]))):
            continue
        noise = max(1.05 * median_abs_change, 0.01)
        windows = np.lib.stride_tricks.sliding_window_view(
            np.pad(difference, 10, mode="reflect"), 21
        )
        is_inlier = np.abs(difference - np.median(windows, axis=1)) <= 4 * noise
        row = np.full(len(days), np.nan)
        row[station_idx[is_inlier]] = difference[is_inlier]
        rows.append(row)
        noise_levels.append(noise)
    return np.reshape(rows, (len(rows), len(days))), np.array(noise_levels)


def _low_high_medians(values: np.ndarray) -> np.ndarray:
    """Return the lower and upper median of each column, ignoring NaN, or zero if it has fewer than two values."""
    valid_counts = (~np.isnan(values)).sum(axis=0)
    sorted_values = np.sort(
        np.pad(values, ((0, 1), (0, 0)), constant_values=np.nan), axis=0
    )
    return np.where(
        valid_counts >= 2,
        np.take_along_axis(
            sorted_values,
            np.array([(valid_counts - 1) // 2, valid_counts // 2]),
            axis=0,
        ),
        0,
    )


def _majority_bound(values: np.ndarray) -> np.ndarray:
    """Return, per column, the value farthest from zero that more than half of the non-NaN values reach."""
    lower, upper = _low_high_medians(values)
    return np.clip(0, lower, upper)
