"""Model tests using held-out data and synthetic station networks with known ground truth."""

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import expr

from meteospark.climate.anomalies import with_anomaly
from meteospark.definitions import with_definitions
from meteospark.models import homogenise, queries
from meteospark.models.apparent_temperature import predict_apparent_temperature
from meteospark.models.forecast import forecast_next_day
from meteospark.models.multivariate import multivariate_outliers
from meteospark.models.precip_type import predict_snow
from meteospark.models.regimes import weather_regimes
from meteospark.plans.summaries import station_days
from meteospark.quality.filling import estimate_missing_days
from meteospark.schema import MEASURES
from meteospark.sources.tables import read_table
from meteospark.workspace import materialize
from tests.builders import make_input_df, make_reading, table, utc
from tests.compare import assert_tables_equal, run_sql

FIRST_DAY = date(2023, 1, 1)
DAYS_SCHEMA = "station_id BIGINT, formatted_date DATE, avg_temperature_c DOUBLE"
REGIME_SCHEMA = f"{DAYS_SCHEMA}, avg_humidity DOUBLE, avg_wind_speed_kmh DOUBLE"


@pytest.fixture(params=["sf0.001", "sf0.01"])
def data_dir(request, data_root):
    return str(data_root / request.param)


def replace_values_from_date(observations, start_date, column, value):
    return observations.withColumn(
        column, expr(f"if(ts_text >= '{start_date}', {value}, {column})")
    )


def test_apparent_temperature_mae_is_at_most_half_of_constant_offset_baseline(
    spark, data_dir
):
    predictions = queries.apparent_temperature_model(spark, data_dir).toArrow()
    usable_sql = """
        SELECT *, apparent_temperature_c IS NOT NULL AND formatted_date < DATE '2024-07-01' AS trains
        FROM typed_observations
        WHERE dated AND abs(temperature_c) <= 50 AND humidity BETWEEN 0 AND 1 AND wind_speed_kmh >= 0
    """
    holdout_sql = "SELECT row_seq, station_id, apparent_temperature_c FROM usable WHERE NOT trains"
    assert_tables_equal(
        predictions.drop_columns("predicted_c"),
        run_sql(data_dir, with_definitions(holdout_sql, usable=usable_sql)),
    )
    mae_ratio_sql = """
        SELECT avg(abs(predicted_c - apparent_temperature_c)) / avg(abs(temperature_c - apparent_temperature_c
                 + (SELECT avg(apparent_temperature_c - temperature_c) FROM usable WHERE trains)))
        FROM predictions JOIN usable USING (row_seq, apparent_temperature_c)
    """
    assert (
        run_sql(
            data_dir,
            with_definitions(mae_ratio_sql, usable=usable_sql),
            predictions=predictions,
        )[0][0].as_py()
        <= 0.5
    )


def test_snow_probability_beats_base_rate_baseline(spark, data_dir):
    predictions = queries.precip_type_model(spark, data_dir).toArrow()
    usable_sql = """
        SELECT *, CASE precip_type WHEN 'snow' THEN true WHEN 'rain' THEN false END AS is_snow,
               is_snow IS NOT NULL AND formatted_date < DATE '2024-07-01' AS trains
        FROM typed_observations WHERE dated AND abs(temperature_c) <= 50
    """
    holdout_sql = with_definitions(
        "SELECT row_seq, station_id, is_snow FROM usable WHERE NOT trains",
        usable=usable_sql,
    )
    assert_tables_equal(
        predictions.drop_columns("snow_probability"), run_sql(data_dir, holdout_sql)
    )
    assert predictions["snow_probability"].to_pandas().between(0, 1).all()
    brier_ratio_sql = """
        SELECT avg((snow_probability - is_snow::INTEGER) ** 2)
               / avg(((SELECT avg(is_snow::INTEGER) FROM usable WHERE trains) - is_snow::INTEGER) ** 2)
        FROM predictions
    """
    assert (
        run_sql(
            data_dir,
            with_definitions(brier_ratio_sql, usable=usable_sql),
            predictions=predictions,
        )[0][0].as_py()
        <= 0.7
    )


def test_forecast_beats_persistence_baseline(spark, data_dir):
    forecasts = queries.next_day_temperature_forecast(spark, data_dir).toArrow()
    daily_sql = """
        SELECT station_id, formatted_date, avg(temperature_c) AS actual_c
        FROM latest_observations WHERE abs(temperature_c) <= 50 GROUP BY ALL
    """
    holdout_sql = """
        SELECT d.*, p.actual_c AS previous_c
        FROM days d JOIN days p ON p.station_id = d.station_id AND p.formatted_date = d.formatted_date - 1
        WHERE d.formatted_date >= DATE '2024-07-01'
    """
    assert_tables_equal(
        forecasts.drop_columns("predicted_c"),
        run_sql(data_dir, with_definitions(holdout_sql, days=daily_sql)),
    )
    pdf = forecasts.to_pandas()
    assert ((pdf.predicted_c - pdf.actual_c) ** 2).mean() < (
        (pdf.previous_c - pdf.actual_c) ** 2
    ).mean()


@pytest.mark.parametrize(
    ("predict", "label", "other_value", "prediction"),
    [
        (predict_apparent_temperature, "apparent_temperature_c", "-40", "predicted_c"),
        (predict_snow, "precip_type", "'snow'", "snow_probability"),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, awkward_dir, predict, label, other_value, prediction
):
    observations = read_table(spark, awkward_dir, "observations")
    relabelled = replace_values_from_date(
        observations, "2024-07-01", label, other_value
    )
    assert_tables_equal(
        predict(relabelled).select("row_seq", prediction),
        predict(observations).select("row_seq", prediction),
    )


def test_forecast_does_not_use_same_day_or_future_data(spark, awkward_dir):
    observations = read_table(spark, awkward_dir, "observations")
    forecasts = [
        forecast_next_day(df)
        .where("formatted_date <= DATE '2024-08-15'")
        .drop("actual_c")
        .toArrow()
        for df in (
            observations,
            replace_values_from_date(observations, "2024-08-15", "temperature_c", "33"),
        )
    ]
    assert forecasts[0].num_rows > 40
    assert_tables_equal(*forecasts)


def test_predictions_are_finite_with_single_training_row_and_extreme_values(spark):
    rows = [
        make_reading("2024-01-01"),
        make_reading("2024-08-01", wind_speed_kmh=math.inf),
        make_reading("2024-08-02"),
    ]
    observations = make_input_df(spark, "observations", rows)
    apparent_temps = [
        row.predicted_c
        for row in predict_apparent_temperature(observations)
        .orderBy("row_seq")
        .collect()
    ]
    assert math.isfinite(apparent_temps[0]) and apparent_temps[1] == pytest.approx(8)
    assert [
        row.snow_probability for row in predict_snow(observations).collect()
    ] == pytest.approx([0, 0], abs=0.01)


@pytest.mark.parametrize(
    "predict", [predict_apparent_temperature, predict_snow, forecast_next_day]
)
def test_empty_training_set_yields_no_predictions(spark, predict):
    assert predict(
        make_input_df(
            spark,
            "observations",
            [make_reading("2024-07-01"), make_reading("2024-07-02")],
        )
    ).isEmpty()


def test_neighbour_imputation_beats_monthly_mean_on_held_out_days(spark, sample_dir):
    observations = read_table(spark, sample_dir, "observations")
    daily_df = materialize(
        station_days(observations).where("abs(avg_temperature_c) <= 50")
    )
    is_held_out = expr("pmod(xxhash64(station_id, formatted_date), 10) = 0")
    estimates = estimate_missing_days(
        daily_df.where(~is_held_out), read_table(spark, sample_dir, "stations")
    )
    scored = (
        with_anomaly(daily_df)
        .join(estimates, ["station_id", "formatted_date"])
        .toPandas()
    )
    assert len(scored) > 500
    assert (
        scored.estimated_c - scored.avg_temperature_c
    ).abs().mean() < 0.6 * scored.anomaly_c.abs().mean()


def assert_good_regimes(daily_pdf):
    features = daily_pdf[["avg_temperature_c", "avg_humidity", "avg_wind_speed_kmh"]]
    scaled = ((features - features.mean()) / features.std(ddof=0)).fillna(0)
    centroids = scaled.groupby(daily_pdf.regime).mean()
    assert list(centroids.index) == list(range(6))
    sq_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(daily_pdf)), daily_pdf.regime]
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12).mean() >= 0.95
    quantile_bins = (
        (daily_pdf.avg_temperature_c.rank(method="first") - 1) * 6 // len(daily_pdf)
    )
    assert (
        assigned_sq_distances.sum()
        <= ((scaled - scaled.groupby(quantile_bins).transform("mean")) ** 2)
        .to_numpy()
        .sum()
        + 1e-9
    )


def test_regime_inertia_does_not_exceed_temperature_binning_baseline(spark, data_dir):
    regimes = queries.weather_regimes(spark, data_dir).toArrow()
    valid_days_sql = """
        SELECT station_id, formatted_date, avg_temperature_c, avg_humidity, avg_wind_speed_kmh
        FROM station_daily_weather
        WHERE abs(avg_temperature_c) <= 50 AND avg_humidity BETWEEN 0 AND 1 AND avg_wind_speed_kmh >= 0
    """
    assert_tables_equal(
        regimes.drop_columns("regime"),
        run_sql(data_dir, with_definitions(valid_days_sql)),
    )
    assert_good_regimes(regimes.to_pandas())


@pytest.mark.parametrize(
    "points",
    [
        [(5.0, 0.5, 3.0)] * 500
        + [(5.0, 0.5, wind) for wind in (3.001, 3.002, 3.003, 4.0, 900.0)],
        [(step / 16, 0.5, 3.0) for step in range(600)],
    ],
    ids=["six distinct points", "only temperature varies"],
)
def test_regimes_handle_degenerate_input(spark, points):
    daily_df = table(
        spark,
        REGIME_SCHEMA,
        [(station, FIRST_DAY, *point) for station, point in enumerate(points)],
    )
    assert_good_regimes(weather_regimes(daily_df).toPandas())


@pytest.mark.parametrize("distinct", [1, 3])
def test_fewer_than_six_distinct_points_get_one_regime_each(spark, distinct):
    daily_df = table(
        spark,
        REGIME_SCHEMA,
        [(n, FIRST_DAY, 0.1 + n % distinct, 0.3, 0.7) for n in range(30)],
    )
    assert_tables_equal(
        weather_regimes(daily_df).select("station_id", "regime"),
        [(n, n % distinct) for n in range(30)],
    )


def test_multivariate_outlier_detection_is_scale_invariant_and_skips_degenerate_stations(
    spark,
):
    rng = np.random.default_rng(8)
    values = rng.normal(size=(300, 6))
    values[:, 1] = values[:, 0] + values[:, 1] / 10
    values[0, :2] = (1, -1)
    constant, collinear = values.copy(), values.copy()
    constant[:, 5], collinear[:, 5] = 0.1, 2 * values[:, 4]
    stations = {
        1: values,
        2: values * [1, 1, 100, 3.6, 1000, 1] + 1000,
        3: values[:99],
        4: constant,
        5: collinear,
    }
    rows = [
        make_reading(
            utc("2024-01-01") + timedelta(hours=hour),
            station_id=station,
            **dict(zip(MEASURES, row)),
        )
        for station, matrix in stations.items()
        for hour, row in enumerate(matrix)
    ]
    original, rescaled = (
        multivariate_outliers(make_input_df(spark, "observations", rows))
        .orderBy("row_seq")
        .collect()
    )
    assert (original.row_seq, rescaled.row_seq) == (1, 301)
    assert original.score == pytest.approx(rescaled.score)


@pytest.mark.parametrize("extra_amplitude", [0, 2])
def test_homogenisation_removes_injected_shifts_and_preserves_regional_signal(
    spark, extra_amplitude
):
    rng = np.random.default_rng(9)
    day = np.arange(700)
    # All stations warm by three degrees on day 400. This is a real weather signal and must be preserved.
    regional_signal = (
        10 - 9 * np.cos(day / 58.1) + rng.normal(0, 3, 700) + 3 * (day >= 400)
    )
    injected_shifts = {(1, 200): 2.0, (1, 480): -3.0, (2, 210): 2.5, (3, 350): -1.5}
    ground_truth = {
        station: regional_signal + station / 4 + rng.normal(0, 0.6, 700)
        for station in range(1, 11)
    }
    # Stronger seasonality is not a level shift. Station 3 also has an injected shift; station 6 does not.
    for station in (3, 6):
        ground_truth[station] -= extra_amplitude * np.cos(day / 58.1 - station)
    observed = {station: series.copy() for station, series in ground_truth.items()}
    for (station, shift_day), magnitude in injected_shifts.items():
        observed[station][:shift_day] -= magnitude
    # Station 4 has three outlier days, 5 starts late, and 10 has a shift that is undetectable without neighbours.
    ground_truth[4][100:103] = observed[4][100:103] = 45
    ground_truth[10][300:] = observed[10][300:] = observed[10][300:] + 4
    rows = [
        (station, FIRST_DAY + timedelta(days=int(d)), series[d])
        for station, series in observed.items()
        for d in day[450 if station == 5 else 0 :]
    ]
    daily_df = table(spark, DAYS_SCHEMA, rows)
    locations = [
        {
            "station_id": s,
            "latitude": -60.0 if s == 10 else 47 + s / 10,
            "longitude": 15.0,
        }
        for s in observed
    ]
    stations = make_input_df(spark, "stations", locations)

    shifts = sorted(homogenise.detect_artificial_shifts(daily_df, stations).collect())
    assert [shift.station_id for shift in shifts] == [
        station for station, _ in injected_shifts
    ]
    for shift, ((_, shift_day), magnitude) in zip(shifts, injected_shifts.items()):
        assert abs((shift.shift_date - FIRST_DAY).days - shift_day) <= 3
        assert shift.shift_c == pytest.approx(magnitude, abs=0.25)

    series = homogenise.homogenise_series(daily_df, stations).collect()
    errors = [
        row.homogenised_c
        - ground_truth[row.station_id][(row.formatted_date - FIRST_DAY).days]
        for row in series
    ]
    assert len(series) == len(rows)
    assert np.abs(errors).mean() < 0.03
    assert {row.station_id for row in series if row.adjustment_c} == {1, 2, 3}
