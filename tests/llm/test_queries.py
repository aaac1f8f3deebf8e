"""Tests for the LLM queries and corpus pipeline on sample and empty tables."""

import hashlib
import zlib
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from meteospark.llm import queries, statements
from meteospark.workspace import materialize
from tests.compare import assert_tables_equal, run_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, collect_sorted_tuples
from tests.llm.test_pii import plain_spans
from tests.llm.test_simhash import reference_fingerprint

TABLES = ("documents", "labels", "benchmark", "conversations")


def formatted_conversations(spark, data_dir):
    return queries.compute_formatting_digests(
        queries.read_text_table(spark, data_dir, "conversations")
    )


QUERIES = [
    corpus_pipeline.run,
    queries.benchmark_leaks,
    queries.packed_documents,
    queries.exact_duplicates,
    queries.document_licenses,
    queries.document_shards,
    queries.quality_scores,
    queries.near_duplicates,
    formatted_conversations,
    queries.personal_data,
    queries.document_languages,
]


def run_all_queries(spark, data_dir):
    with ThreadPoolExecutor(4) as pool:
        return {
            query: pool.submit(
                lambda query_fn: query_fn(spark, data_dir).toArrow(), query
            )
            for query in QUERIES
        }


@pytest.fixture(scope="module")
def tables(sample_dir):
    return {name: pq.read_table(f"{sample_dir}/{name}.parquet") for name in TABLES}


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    return run_all_queries(spark, sample_dir)


@pytest.fixture(scope="module")
def empty_results(spark, tables, tmp_path_factory):
    empty_dir = tmp_path_factory.mktemp("no_texts")
    for name, table in tables.items():
        pq.write_table(table[:0], empty_dir / f"{name}.parquet")
    return run_all_queries(spark, str(empty_dir))


@pytest.fixture(scope="module")
def per_document(results, tables):
    """Return a function that joins a query's result to the documents and their labels."""
    labeled_docs = (
        tables["documents"].to_pandas().merge(tables["labels"].to_pandas(), how="left")
    )

    def join_query_result(query):
        result = results[query].result().to_pandas()
        assert sorted(result.doc_id) == sorted(labeled_docs.doc_id)
        return labeled_docs.merge(result, on="doc_id")

    return join_query_result


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_input_returns_empty_result_with_same_columns(
    results, empty_results, query
):
    assert_tables_equal(empty_results[query].result(), results[query].result()[:0])


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.exact_duplicates, statements.EXACT_DUPLICATES_SQL),
        (formatted_conversations, statements.FORMATTING_DIGESTS_SQL),
    ],
    ids=["exact duplicates", "formatting digests"],
)
def test_query_matches_reference_sql(results, tables, sample_dir, query, statement):
    assert_tables_equal(
        results[query].result(), run_sql(sample_dir, statement, **tables)
    )


def test_document_is_contaminated_iff_it_contains_benchmark_item(per_document, tables):
    def normalize_text(text):
        return "".join(filter(str.isalnum, text.casefold()))

    docs = per_document(queries.benchmark_leaks)
    items = list(map(normalize_text, tables["benchmark"]["text"].to_pylist()))
    assert docs.contaminated.any()
    assert docs.contaminated.tolist() == [
        any(item in text for item in items) for text in map(normalize_text, docs.text)
    ]


def test_contamination_is_checked_per_row_with_null_or_duplicate_ids(spark, tmp_path):
    item = prose(1, 30)
    docs = {
        "doc_id": [1, 1, 2, 2, None, None],
        "text": [item, "clean", item, item, item, None],
    }
    pq.write_table(pa.table(docs), tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [7], "text": [item]}), tmp_path / "benchmark.parquet"
    )
    actual = collect_sorted_tuples(
        queries.benchmark_leaks(spark, str(tmp_path)),
        "doc_id",
        "contaminated",
        "n_items",
    )
    assert actual == [
        (1, False, 0),
        (1, True, 1),
        (2, True, 1),
        (2, True, 1),
        (None, False, 0),
        (None, True, 1),
    ]


def test_benchmark_leaks_lists_all_matched_items_with_overlaps_and_scores(
    spark, tmp_path
):
    items = {9: prose(1, 30), 4: prose(2, 30), None: prose(3, 30)}
    docs = {
        "doc_id": [1, 2],
        "text": [f"{items[9]} {items[None]} {prose(2, 21)}", "clean"],
    }
    pq.write_table(pa.table(docs), tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": list(items), "text": list(items.values())}),
        tmp_path / "benchmark.parquet",
    )
    contaminated, clean = (
        queries.benchmark_leaks(spark, str(tmp_path)).orderBy("doc_id").collect()
    )
    assert (
        contaminated.n_items,
        contaminated.item_ids,
        contaminated.question_overlaps,
    ) == (3, [None, 4, 9], [1, 1, 1])
    assert contaminated.answer_overlaps == [
        1,
        0,
        1,
    ] and contaminated.scores == pytest.approx([1, 1, 1])
    assert (
        clean.item_ids
        == clean.question_overlaps
        == clean.answer_overlaps
        == clean.scores
        == []
    )


def test_detects_license_notices(per_document):
    docs = per_document(queries.document_licenses)
    assert (
        docs.license.notna()
        == docs.text.str.contains("licensed|released|rights", case=False)
    ).all()
    assert set(docs.license[docs.text.str.contains("MIT License")]) == {"MIT"}


def test_shards_are_balanced_and_preserve_text(per_document):
    docs = per_document(queries.document_shards)
    shard_sizes = docs.groupby("shard").size()
    assert (
        list(shard_sizes.index) == list(range(24))
        and shard_sizes.max() - shard_sizes.min() <= 1
    )
    contents = [text.encode() for text in docs.text]
    assert list(zip(docs["size"], docs.text_crc32)) == [
        (len(content) + 8, zlib.crc32(content)) for content in contents
    ]


def test_quality_and_language_predictions_are_accurate_on_holdout_set(per_document):
    quality = per_document(queries.quality_scores)
    languages = per_document(queries.document_languages)
    assert quality.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in quality.doc_id
    ]
    assert languages.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in languages.doc_id
    ]
    acceptance_rates = quality[quality.held_out].groupby("quality").predicted.mean()
    assert acceptance_rates[0] < 0.2 and acceptance_rates[1] > 0.98
    assert (languages.lang == languages.lang_pred)[languages.held_out].mean() > 0.98


def test_fingerprints_and_spans_are_serialized_as_strings(per_document):
    docs = per_document(queries.near_duplicates)[:100]
    assert docs.fingerprint.tolist() == [
        f"{reference_fingerprint(text):016x}" for text in docs.text
    ]
    docs = per_document(queries.personal_data)
    expected_spans = [
        ",".join("%s:%d:%d" % span for span in plain_spans(text)) for text in docs.text
    ]
    assert docs.base_sha256.tolist() == [
        hashlib.sha256(spans.encode()).hexdigest() for spans in expected_spans
    ]
    assert docs.n_card.tolist() == [spans.count("card") for spans in expected_spans]
    assert set(docs.spans[~docs.text.str.contains("[0-9]")]) == {""}


def test_packed_sequences_are_near_capacity(results):
    chunks = results[queries.packed_documents].result().to_pandas()
    sequence_lengths = chunks.groupby("sequence_id")["length"].sum()
    assert sequence_lengths.max() == 1024 and sequence_lengths.mean() > 1020
    assert (
        chunks.groupby("doc_id")["length"].transform("sum") == chunks.doc_tokens
    ).all()


def test_pipeline_packs_only_clean_deduplicated_documents(results, per_document):
    docs = per_document(queries.benchmark_leaks)
    is_packed = docs.doc_id.isin(
        results[corpus_pipeline.run].result()["doc_id"].to_pylist()
    )
    component_ids = per_document(queries.near_duplicates).component_id
    is_clean = (
        per_document(queries.quality_scores).predicted == 1
    ) & ~docs.contaminated
    assert is_clean[is_packed].all() and component_ids[is_packed].is_unique
    assert is_packed[is_clean & ~component_ids.duplicated(keep=False)].all()


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, sample_dir):
    docs = documents(
        spark, [(None, text) for text in EDGE_CASE_TEXTS] + [(-1, "twice")] * 2
    )
    expected_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        docs = materialize(stage(spark, docs, sample_dir))
    assert collect_sorted_tuples(docs, "doc_id") == [(-1,)] + [(None,)] * 4


def test_interrupted_pipeline_resumes_after_last_completed_stage(
    spark, sample_dir, tmp_path, monkeypatch
):
    input_counts = []

    def halve_rows(spark, docs, sf_dir):
        input_counts.append(docs.count())
        if len(input_counts) == 2:
            raise InterruptedError("made-up stop")
        return docs.limit(input_counts[-1] // 2)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", halve_rows), ("second", halve_rows)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    assert (
        corpus_pipeline.run(spark, sample_dir, str(tmp_path)).count()
        == input_counts[0] // 4
    )
    assert input_counts[1:] == [input_counts[0] // 2] * 2
