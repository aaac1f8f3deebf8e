"""Wind speed units and strength classes."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Wind strength classes with their inclusive upper bounds in m/s.
WIND_CLASSES = {
    "Calm": 1.5,
    "Light Air": 3.3,
    "Light Breeze": 5.4,
    "Gentle Breeze": 7.9,
    "Moderate Breeze": 10.7,
    "Fresh Breeze": 13.8,
    "Strong Breeze": 17.1,
    "Near Gale": 20.7,
    "Gale": 24.4,
    "Strong Gale": 28.4,
    "Storm": 32.6,
    "Violent Storm": float("inf"),
}


def _kmh_to_ms_sql(kmh: str) -> str:
    # Dividing by 3.6 rounds differently and moves speeds such as 11.88 km/h into the next class.
    return f"({kmh}) * 1000 / 3600"


def kmh_to_ms(kmh: str) -> Column:
    return expr(_kmh_to_ms_sql(kmh))


def wind_strength(kmh: str) -> Column:
    """Return the strength class for a speed in km/h; null if the speed is missing, zero or negative."""
    speed_ms = _kmh_to_ms_sql(kmh)
    when_clauses = " ".join(
        f"WHEN {speed_ms} <= double('{upper_bound}') THEN '{label}'"
        for label, upper_bound in WIND_CLASSES.items()
    )
    return expr(f"CASE WHEN {speed_ms} <= 0 THEN NULL {when_clauses} END")
