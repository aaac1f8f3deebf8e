import re
from itertools import accumulate

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from meteospark.llm.expressions import bisect_right, prefix_sums
from meteospark.llm.sampling import SampleLimits, sample_labelled_texts
from meteospark.llm.texts import CharacterBatch, iter_slices
from tests.llm.corpus import documents, collect_sorted_tuples


@given(st.lists(st.text("abAİé雪😀1 \n-", max_size=20), min_size=1, max_size=5))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = CharacterBatch(texts, lower=True).words()
    expected = [
        re.findall(r"[^\W_]+", text.replace("İ", "I").lower()) for text in texts
    ]
    assert np.diff(words.bounds).tolist() == list(map(len, expected))
    all_words = sum(expected, [])
    assert (
        len(set(zip(all_words, words.hashes)))
        == len(set(all_words))
        == len(set(words.hashes))
    )


@given(st.lists(st.integers(0, 30)))
def test_slices_cover_all_rows_and_respect_limits(sizes):
    batches = [
        sizes[batch_slice] for batch_slice in iter_slices(np.array(sizes, int), 20, 3)
    ]
    assert sum(batches, []) == sizes
    assert all(
        len(batch) == 1 or (sum(batch) <= 20 and 1 < len(batch) <= 3)
        for batch in batches
    )


def test_prefix_sums_carry_across_block_boundaries(spark):
    sizes_df = spark.range(1).select(
        explode(lit([0, 1, 255, 256, 257, 600])).alias("size")
    )
    totals = prefix_sums(F.slice(sequence(lit(1), lit(600)), 1, col("size")))
    for size, actual in sizes_df.select("size", totals).collect():
        assert actual == list(accumulate(range(size + 1)))


def test_bisect_right_counts_equal_values(spark):
    counts_df = spark.range(7).select(
        *(bisect_right(col("id"), values, "bigint") for values in ([1, 3, 3, 5], []))
    )
    assert list(map(tuple, counts_df.collect())) == [
        (count, 0) for count in (0, 1, 1, 3, 3, 4, 4)
    ]


def test_sample_is_bounded_balanced_and_independent_of_row_order(spark):
    rows = [
        (n, f"text {n:05}", "rare" if n % 20 == 0 else "common") for n in range(1000)
    ] + [(1000, "x" * 999, "lone")]

    def collect_sample(input_rows):
        docs = documents(spark, input_rows, ", lang STRING")
        return collect_sorted_tuples(
            sample_labelled_texts(
                docs, None, SampleLimits(80, 600), "doc_id", "text", "lang"
            ),
            "*",
        )

    sample = collect_sample(rows)
    assert sample == collect_sample(rows[::-1])
    assert len(sample) == 60
    assert 20 <= sum(label == "rare" for _, label, _ in sample) <= 40
