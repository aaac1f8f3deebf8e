import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meteospark.llm import packing, tokenization
from meteospark.llm.packing import SequenceLimits, pack_examples, plan_sequences
from meteospark.llm.tokenization import CachingTokenizer
from tests.builders import table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, get_query_plan, prose

FRAGMENTS = [
    "a",
    "It",
    "'s",
    "'",
    "é",
    "雪",
    "42",
    ".",
    "!",
    "<",
    "<|endoftext|>",
    *" \n\t\x1c\x85  　",
]


def get_tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_tokenizer_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenization, "CACHE_BYTES", 2000)
    caching_tokenizer = CachingTokenizer(get_tokenizer_path(name))
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(name))

    @settings(max_examples=400)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=4
        )
    )
    @example(["a\n\n", "", "b"])
    def assert_encodings_match(texts):
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        ids, lengths = caching_tokenizer.encode(pa.array(["skipped", *texts])[1:])
        assert (ids.tolist(), lengths.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )

    assert_encodings_match()


@given(
    st.lists(
        st.tuples(st.integers(0, 40), st.integers(1, 40)), min_size=1, max_size=40
    ),
    st.builds(
        SequenceLimits, st.integers(1, 50), st.integers(1, 6), st.integers(1, 50)
    ),
    st.sampled_from([None, 0, 3]),
)
def test_packs_each_token_once_within_sequence_limits(examples, limits, max_padding):
    prompt_lens, answer_lens = np.array(examples).T
    positions_by_example = defaultdict(list)
    masks_by_sequence = defaultdict(list)
    for sequence_id, offset, example_id, start, length in plan_sequences(
        prompt_lens + answer_lens, prompt_lens, limits, max_padding
    ):
        assert length > 0 and offset == sum(map(len, masks_by_sequence[sequence_id]))
        masks_by_sequence[sequence_id].append(
            np.arange(start, start + length) >= prompt_lens[example_id]
        )
        positions_by_example[example_id].append(list(range(start, start + length)))
    for segment_masks in masks_by_sequence.values():
        loss_mask = np.concatenate(segment_masks)
        assert len(loss_mask) <= limits.tokens and len(segment_masks) <= limits.segments
        assert loss_mask.sum() <= limits.loss_tokens
    for example_id, (prompt_len, answer_len) in enumerate(examples):
        assert sorted(sum(positions_by_example[example_id], [])) == list(
            range(prompt_len + answer_len)
        )
        if (
            max_padding is None
            and prompt_len + answer_len <= limits.tokens
            and answer_len <= limits.loss_tokens
        ):
            assert len(positions_by_example[example_id]) == 1


def test_long_prompts_are_paired_with_long_answers():
    prompt_lens = np.array([45] * 10 + [5] * 10)
    segments = plan_sequences(
        np.full(20, 50),
        prompt_lens,
        SequenceLimits(tokens=100, segments=4, loss_tokens=50),
        None,
    )
    assert len(set(segments[:, 0])) == 10


def test_packing_is_lossless_with_low_padding_and_no_shuffle(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(packing, "POOL_ROWS", 64)
    texts = [
        *EDGE_CASE_TEXTS,
        prose(0, 100_000),
        *(prose(seed, seed) for seed in range(300)),
    ]
    rows = [
        (doc_id, text, prose(doc_id, 5) if doc_id % 2 else None)
        for doc_id, text in enumerate(texts)
    ]
    docs_df = documents(spark, rows, ", prompt STRING")
    packed_df = pack_examples(
        docs_df,
        get_tokenizer_path(),
        SequenceLimits(256, 16, 256),
        prompt_column="prompt",
        max_padding=2,
    )
    assert "Exchange" not in get_query_plan(packed_df, capsys)

    segments = sorted(packed_df.collect(), key=lambda segment: segment.start)
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path())
    for doc_id, text, prompt in rows:
        doc_segments = [segment for segment in segments if segment.doc_id == doc_id]
        answer_ids = [*reference_tokenizer.encode(text or "").ids, 0]
        expected = reference_tokenizer.encode(prompt or "").ids + answer_ids
        assert (
            np.frombuffer(
                b"".join(segment.token_ids for segment in doc_segments), "<u4"
            ).tolist()
            == expected
        )
        assert sum(segment.loss_tokens for segment in doc_segments) == len(answer_ids)
        assert {segment.example_tokens for segment in doc_segments} == {len(expected)}
    sequence_lens = defaultdict(int)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == sequence_lens[segment.sequence_id]
        sequence_lens[segment.sequence_id] += segment.length
    assert (
        max(sequence_lens.values()) == 256
        and np.mean(list(sequence_lens.values())) > 254
    )


def test_sequence_ids_stay_unique_when_partitions_share_a_task(spark):
    local_df = table(
        spark, "doc_id BIGINT, text STRING", [(doc_id, "a") for doc_id in range(40)]
    )
    for docs_df in (local_df, local_df.repartition(4, "doc_id")):
        positions = (
            pack_examples(docs_df, get_tokenizer_path())
            .coalesce(1)
            .select("sequence_id", "offset")
            .collect()
        )
        assert len(set(positions)) == 40


def test_packs_duplicate_rows_and_null_ids(spark):
    packed_df = pack_examples(
        documents(spark, [(1, "a"), (1, "a"), (None, None)]), get_tokenizer_path()
    )
    assert sorted(
        (segment.length, segment.doc_id) for segment in packed_df.collect()
    ) == [(1, None), (2, 1), (2, 1)]
