"""Gridded and area-weighted temperature anomalies.

The pooled daily table is biased towards regions where stations are dense or report often. Averaging anomalies within
latitude/longitude grid boxes first, then weighting the boxes by area, removes that bias.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, cos, count, floor, least, lit, radians, when

from meteospark.climate.anomalies import with_anomaly
from meteospark.functions.limits import is_plausible
from meteospark.operators.stations import filter_valid_coordinates


def compute_grid_box_anomalies(
    station_days: DataFrame, stations: DataFrame, box_degrees: int = 5
) -> DataFrame:
    """Compute the station count and mean anomaly per grid box and date.

    Only stations with valid coordinates and a plausible daily temperature contribute. A box is identified by its
    centre and includes its southern and western edges. The northernmost row also includes the pole.
    """
    if 90 % box_degrees:
        raise ValueError("Boxes must divide 90 degrees evenly")
    lat_index = least(floor(col("latitude") / box_degrees), lit(90 // box_degrees - 1))
    lon_index = floor(
        when(col("longitude") == 180, -180).otherwise(col("longitude")) / box_degrees
    )
    station_boxes = filter_valid_coordinates(stations).select(
        "station_id",
        ((lat_index + 0.5) * box_degrees).alias("box_latitude"),
        ((lon_index + 0.5) * box_degrees).alias("box_longitude"),
    )
    return (
        with_anomaly(station_days.filter(is_plausible("avg_temperature_c")))
        .join(station_boxes, "station_id")
        .groupBy("box_latitude", "box_longitude", "formatted_date")
        .agg(count("*").alias("stations"), avg("anomaly_c").alias("anomaly_c"))
    )


def compute_area_weighted_anomalies(box_anomalies: DataFrame) -> DataFrame:
    """Compute the daily area-weighted anomaly over grid boxes with stations, and the unweighted station mean."""
    area_weight = cos(radians("box_latitude"))
    station_count = col("stations")
    anomaly = col("anomaly_c")
    return box_anomalies.groupBy("formatted_date").agg(
        count("*").alias("boxes"),
        F.sum(station_count).alias("stations"),
        (F.sum(area_weight * anomaly) / F.sum(area_weight)).alias("area_anomaly_c"),
        (F.sum(station_count * anomaly) / F.sum(station_count)).alias(
            "station_anomaly_c"
        ),
    )
