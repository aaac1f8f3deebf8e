import pytest
from pyspark.sql.functions import col

from meteospark.llm.joins import apply_dedup_decisions, row_key
from tests.llm.corpus import documents, get_query_plan, collect_sorted_tuples

UNIQUE_ROWS = [(1, "stays"), (1, "goes"), (2, "stays"), (None, "stays"), (3, None)]
DUPLICATE_ROWS = [(None, None)] * 600 + [(4, "goes")] * 600 + [(5, "stays")] * 2


def get_retained_docs(docs_df):
    is_retained = ~col("text").eqNullSafe("goes")
    decisions_df = docs_df.select(
        row_key("doc_id", "text").alias("row_key"), is_retained.alias("kept")
    )
    return apply_dedup_decisions(docs_df, decisions_df, "doc_id", "text")


def assert_retained_rows_appear_once(spark, rows):
    docs_df = documents(spark, rows)
    retained_df = get_retained_docs(docs_df)
    assert retained_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(retained_df, "doc_id", "text") == sorted(
        {row for row in rows if row[1] != "goes"}, key=repr
    )


@pytest.mark.parametrize(
    "rows",
    [[], UNIQUE_ROWS, UNIQUE_ROWS + DUPLICATE_ROWS],
    ids=["empty", "unique", "repeated"],
)
def test_retained_rows_appear_once(spark, rows):
    assert_retained_rows_appear_once(spark, rows)


def test_dropping_few_rows_does_not_shuffle_documents(spark, capsys):
    assert "hashpartitioning" not in get_query_plan(
        get_retained_docs(documents(spark, UNIQUE_ROWS)), capsys
    )


@pytest.mark.usefixtures("as_if_large")
class TestWithBroadcastDisabled:
    def test_retained_rows_appear_once(self, spark):
        assert_retained_rows_appear_once(spark, UNIQUE_ROWS + DUPLICATE_ROWS)
