"""Predict apparent temperature, the only column the daily job never populates, from the other measurements."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from meteospark.functions.limits import is_plausible
from meteospark.models.regression import TRAINING_END, fit_linear_trimmed
from meteospark.operators.readings import parse_readings
from meteospark.workspace import materialize

# Wind speed has no upper plausibility limit, so cap it: values beyond any recorded gust add no more wind chill.
_CAPPED_WIND = "least(wind_speed_kmh, 500)"
# The Magnus formula, in hPa. Humid air feels warmer.
_VAPOUR_PRESSURE = (
    "humidity * 6.105 * exp(17.27 * temperature_c / (237.7 + temperature_c))"
)
_FEATURES = (
    "temperature_c",
    "humidity",
    _VAPOUR_PRESSURE,
    _CAPPED_WIND,
    f"sqrt({_CAPPED_WIND})",
    f"temperature_c * sqrt({_CAPPED_WIND})",
)
_LABEL = "greatest(-150, least(apparent_temperature_c, 150))"


def predict_apparent_temperature(
    observations: DataFrame, training_end: date = TRAINING_END
) -> DataFrame:
    """Return ``predicted_c`` for each plausible row that is unlabelled or dated on or after ``training_end``."""
    valid_df = materialize(
        parse_readings(observations, "formatted_date")
        .filter(
            is_plausible("temperature_c")
            & is_plausible("humidity")
            & is_plausible("wind_speed_kmh")
        )
        .selectExpr(
            "row_seq",
            "station_id",
            "apparent_temperature_c",
            "temperature_c",
            "humidity",
            "wind_speed_kmh",
            f"apparent_temperature_c IS NOT NULL AND formatted_date < DATE '{training_end}' AS trains",
        )
    )
    model = fit_linear_trimmed(valid_df.filter("trains"), _FEATURES, _LABEL)
    predicted = model.prediction() if model else lit(None).cast("double")
    return valid_df.filter("NOT trains" if model else "false").select(
        "row_seq",
        "station_id",
        "apparent_temperature_c",
        predicted.alias("predicted_c"),
    )
