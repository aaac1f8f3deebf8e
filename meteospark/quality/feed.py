"""Per-station latency and delivery metrics for the live feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, when

from meteospark.functions import timestamps
from meteospark.operators.ordered import assign_range_blocks, with_running_aggregates
from meteospark.operators.quantiles import compute_exact_quantiles
from meteospark.schema import STATION_KEY
from meteospark.workspace import materialize


def feed_lateness(feed: DataFrame, late_threshold_s: float = 3600) -> DataFrame:
    """Return each station's redelivered, undated, late and out-of-order message counts, and median and maximum delay."""
    instant = when(
        timestamps.is_valid_timestamp("ts_text"), timestamps.instant("ts_text")
    ).alias("instant")
    messages = materialize(
        feed.select("station_id", "message_id", "received_at", instant)
        .groupBy("station_id", "message_id", "received_at", "instant")
        .agg(count("*").alias("deliveries"))
        .withColumn(
            "delay_s", expr("(unix_micros(received_at) - unix_micros(instant)) / 1e6")
        )
    )
    counts = messages.groupBy("station_id").agg(
        count("*").alias("messages"),
        expr("sum(deliveries - 1) AS redeliveries"),
        expr("count_if(instant IS NULL) AS undated"),
        expr(f"count_if(delay_s > {late_threshold_s}) AS late_messages"),
        F.max("delay_s").alias("max_delay_s"),
    )
    # Break ties by event time, so messages received together are not out of order relative to each other.
    arrival_order = ["received_at", "instant", "message_id"]
    blocks = assign_range_blocks(
        messages.filter("instant IS NOT NULL").select(*STATION_KEY, *arrival_order),
        [*STATION_KEY, *arrival_order],
    )
    out_of_order_counts = (
        with_running_aggregates(
            blocks, STATION_KEY, arrival_order, before={"newest": ("max", "instant")}
        )
        .groupBy("station_id")
        .agg(expr("count_if(instant < newest) AS out_of_order"))
    )
    medians = compute_exact_quantiles(
        messages, STATION_KEY, "delay_s", ["message_id"], {"median_delay_s": 0.5}
    )
    return (
        counts.join(out_of_order_counts, "station_id", "left")
        .join(medians, "station_id", "left")
        .selectExpr(
            "station_id",
            "messages",
            "redeliveries",
            "undated",
            "late_messages",
            "coalesce(out_of_order, 0) AS out_of_order",
            "median_delay_s",
            "max_delay_s",
        )
    )
