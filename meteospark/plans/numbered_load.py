"""Load summaries into catalog tables with a sequential id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from meteospark.operators.ordered import with_row_number
from meteospark.sinks.stores import CatalogStore


def load_with_sequential_ids(
    store: CatalogStore,
    table_name: str,
    schema: str,
    df: DataFrame,
    keys: Sequence[str],
) -> None:
    """Overwrite a table with ``df``, adding a leading sequential ``id`` that starts at 1 and is ordered by ``keys``.

    Parquet tables have no identity columns, so the ids come from a parallel sort.
    """
    store.declare(table_name, f"id BIGINT, {schema}")
    store.replace_rows(table_name, with_row_number(df, keys, "id"))
