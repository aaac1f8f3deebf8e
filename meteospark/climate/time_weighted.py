"""Time-weighted daily mean temperatures, independent of a station's UTC offset and reporting rate."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lead, least, lit, max_by, unix_millis

from meteospark.functions.timestamps import MILLIS_PER_DAY, MILLIS_PER_HOUR, utc_date
from meteospark.operators.ordered import BLOCK_COLUMN, assign_time_blocks
from meteospark.operators.readings import get_latest_readings_by_station


def time_weighted_utc_daily(
    observations: DataFrame, max_hold_hours: int = 12
) -> DataFrame:
    """Compute the time-weighted mean temperature and hours covered per station and UTC date.

    Each temperature is carried forward until the next one, for at most ``max_hold_hours``. Readings are
    pre-aggregated into independent segments. Only a segment's last reading, which extends to the next
    segment and may cross midnight, needs a window over the station's full history.
    """
    if not 0 < max_hold_hours <= 24:
        raise ValueError("A temperature can hold for more than 0 and at most 24 hours")
    max_hold_millis = max_hold_hours * MILLIS_PER_HOUR
    blocks = assign_time_blocks(
        get_latest_readings_by_station(observations, ["temperature_c"]), "instant"
    )
    return blocks.map(
        lambda df: _aggregate_by_utc_date(
            _build_segments(df, max_hold_millis), max_hold_millis
        )
    ).union()


def _aggregate_by_utc_date(segments: DataFrame, max_hold_millis: int) -> DataFrame:
    next_start = lead("first_millis").over(
        Window.partitionBy("station_id").orderBy("first_millis")
    )
    millis_to_midnight = f"{MILLIS_PER_DAY} - pmod(last_millis, {MILLIS_PER_DAY})"
    midnight_split_expr = """stack(2,
        utc_date, held + before_midnight, weighted + before_midnight * last_c,
        utc_date + 1, last_held - before_midnight, (last_held - before_midnight) * last_c
    ) AS (utc_date, held, weighted)"""
    return (
        segments.withColumn(
            "last_held", least(next_start - col("last_millis"), lit(max_hold_millis))
        )
        .withColumn("before_midnight", expr(f"least(last_held, {millis_to_midnight})"))
        .selectExpr("station_id", midnight_split_expr)
        .filter("held > 0")
        .groupBy("station_id", "utc_date")
        .agg(
            expr(f"sum(held) / {MILLIS_PER_HOUR} AS covered_hours"),
            expr("sum(weighted) / sum(held) AS weighted_temperature_c"),
        )
    )


def _build_segments(blocks: DataFrame, max_hold_millis: int) -> DataFrame:
    """Aggregate readings into one segment per station and UTC date, or per hour for high-volume stations.

    The totals exclude the duration of each segment's last reading.
    """
    segment_keys = ["station_id", "utc_date", BLOCK_COLUMN]
    return (
        blocks.filter("temperature_c IS NOT NULL")
        .withColumns(
            {"utc_date": utc_date("instant"), "millis": unix_millis("instant")}
        )
        .withColumn(
            "next_millis",
            lead("millis").over(Window.partitionBy(*segment_keys).orderBy("millis")),
        )
        .withColumn(
            "held",
            expr(
                f"CASE WHEN next_millis IS NOT NULL THEN least(next_millis - millis, {max_hold_millis}) END"
            ),
        )
        .groupBy(*segment_keys)
        .agg(
            expr("coalesce(sum(held), 0) AS held"),
            expr("coalesce(sum(held * temperature_c), 0) AS weighted"),
            F.min("millis").alias("first_millis"),
            F.max("millis").alias("last_millis"),
            max_by("temperature_c", "millis").alias("last_c"),
        )
    )
