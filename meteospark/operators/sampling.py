"""Deterministic stratified sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, lit, row_number, xxhash64


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    id_column: str,
    sample_size: int,
    seed: int = 0,
) -> DataFrame:
    """Sample up to ``sample_size`` rows per stratum, adding ``draw_no`` (in id order) and the sampling ``weight``.

    Selects the rows whose unique ids have the lowest hashes, so row order and task retries do not affect the result.
    Spark also applies the rank limit before the shuffle, so even a large stratum sends few rows to its task.
    """
    stratum_window = Window.partitionBy(*strata)
    sampled_df = (
        df.withColumn("_ticket", xxhash64(id_column, lit(seed)))
        .withColumn(
            "_rank", row_number().over(stratum_window.orderBy("_ticket", id_column))
        )
        .filter(f"_rank <= {sample_size}")
        .withColumn("draw_no", row_number().over(stratum_window.orderBy(id_column)))
        .drop("_ticket", "_rank")
    )
    weights = df.groupBy(*strata).agg(
        expr(f"count(*) / least(count(*), {sample_size}) AS weight")
    )
    return sampled_df.join(weights, list(strata))
