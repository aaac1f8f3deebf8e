"""Replay a recorded table through a streaming job for backfills or testing."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, percentile_approx

from meteospark.streaming.job import ARRIVAL_COLUMNS, StreamJob


def replay(job: StreamJob, source_df: DataFrame, num_chunks: int = 3) -> DataFrame:
    """Write ``source_df`` to the job's inbox in chunks ordered by arrival time and return the job's result.

    The job is stopped after each chunk and resumed from its checkpoint for the next.
    """
    arrival_expr = f"unix_micros(timestamp({ARRIVAL_COLUMNS[job.source_table]}))"
    probabilities = [
        chunk_index / num_chunks for chunk_index in range(1, num_chunks + 1)
    ]
    (quantiles,) = source_df.agg(
        percentile_approx(expr(arrival_expr), probabilities, 100)
    ).first()
    boundaries = sorted(set((quantiles or [])[:-1]))
    chunk_index_expr = " + ".join(
        ["0", *(f"int({arrival_expr} > {boundary})" for boundary in boundaries)]
    )
    inbox_path = f"{job.folder}/inbox"
    for chunk_index in range(len(boundaries) + 1):
        source_df.filter(f"{chunk_index_expr} = {chunk_index}").write.parquet(
            inbox_path, mode="append"
        )
        job.catch_up(inbox_path)
    return job.result()
