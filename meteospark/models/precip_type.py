"""Classify precipitation as rain or snow for readings whose type is missing or unreliable."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from meteospark.functions.limits import is_plausible
from meteospark.models.regression import TRAINING_END, fit_logistic
from meteospark.operators.readings import parse_readings

# The type is certain far from freezing, so clamp the temperature to stop faulty readings there from flattening
# the logistic curve. Snow persists at higher temperatures in dry air; missing humidity is imputed as humid (0.85).
_FEATURES = (
    "rint(greatest(-6, least(temperature_c, 8)) * 8) / 8",
    "rint(greatest(0, least(coalesce(humidity, 0.85), 1)) * 20) / 20",
)


def predict_snow(
    observations: DataFrame, training_end: date = TRAINING_END
) -> DataFrame:
    """Predict ``snow_probability`` for each row outside the training set that has a plausible temperature."""
    valid_df = (
        parse_readings(observations, "formatted_date")
        .filter(is_plausible("temperature_c"))
        .withColumn(
            "is_snow",
            expr("CASE precip_type WHEN 'snow' THEN true WHEN 'rain' THEN false END"),
        )
    )
    is_training = expr(
        f"is_snow IS NOT NULL AND formatted_date < DATE '{training_end}'"
    )
    model = fit_logistic(valid_df.filter(is_training), _FEATURES, "is_snow")
    probability = model.probability() if model else lit(None).cast("double")
    return valid_df.filter(~is_training if model else "false").select(
        "row_seq", "station_id", "is_snow", probability.alias("snow_probability")
    )
