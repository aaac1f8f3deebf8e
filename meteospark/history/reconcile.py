"""Reconcile newly downloaded readings against the historical observations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from meteospark.operators.readings import get_latest_readings
from meteospark.schema import MEASURES, READING_KEY

_COMPARED_COLUMNS = ("precip_type", *MEASURES)
_FETCH_ORDER = ("fetched_at", "download_id", "member", "record_no")


def reconcile(observations: DataFrame, records: DataFrame) -> DataFrame:
    """Count matching, differing, history-only and download-only readings per station. Notes are not compared.

    Both sides are deduplicated by key first, which leaves them partitioned on the join key.
    """
    values = f"struct({', '.join(_COMPARED_COLUMNS)})"
    historical = get_latest_readings(observations, _COMPARED_COLUMNS).selectExpr(
        *READING_KEY, f"{values} AS landed"
    )
    downloaded = get_latest_readings(
        records, _COMPARED_COLUMNS, _FETCH_ORDER
    ).selectExpr(*READING_KEY, f"{values} AS fetched")
    return (
        historical.join(downloaded, list(READING_KEY), "full")
        .groupBy("station_id")
        .agg(
            expr("count_if(landed = fetched) AS equal_readings"),
            expr("count_if(landed != fetched) AS differing_readings"),
            expr("count_if(fetched IS NULL) AS only_history"),
            expr("count_if(landed IS NULL) AS only_downloads"),
        )
    )
