"""Test each query on edge-case, empty and all-null tables, comparing with reference SQL where possible."""

from math import isfinite

import pytest

from orderloom.llm import queries
from orderloom.session import run_concurrently
from tests.llm.corpus import (
    run_reference_query,
    make_edge_case_documents,
    make_edge_case_pages,
)
from tests.support.checks import assert_same_rows


@pytest.fixture
def unusual(odd_corpus, empty_corpus, null_corpus) -> list[str]:
    return [odd_corpus, empty_corpus, null_corpus]


def collect_query_results(spark, query, corpora):
    return run_concurrently(
        spark, lambda corpus: query(spark.newSession(), corpus).collect(), corpora
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_duplicates,
        queries.benchmark_contamination,
        queries.near_duplicate_components,
        queries.archive_round_trip,
    ],
)
def test_query_matches_reference_sql(spark, small_export, unusual, query):
    corpora = [small_export, *unusual]
    for corpus, rows in zip(corpora, collect_query_results(spark, query, corpora)):
        assert_same_rows(rows, run_reference_query(query.__name__, corpus))


def test_likelihoods_are_finite_and_unigram_scores_match_reference_sql(
    spark, small_export, unusual
):
    corpora = [small_export, *unusual]
    for corpus, rows in zip(
        corpora, collect_query_results(spark, queries.document_likelihoods, corpora)
    ):
        assert_same_rows(
            [row[:-1] for row in rows],
            run_reference_query("word_unigram_scores", corpus),
        )
        assert all(isfinite(row.score) and row.score < 0 for row in rows)


@pytest.mark.parametrize(
    "query", [queries.document_quality, queries.document_languages]
)
def test_scores_all_edge_case_documents(spark, unusual, query):
    edge_case_rows, empty_rows, null_rows = collect_query_results(spark, query, unusual)
    assert (len(edge_case_rows), len(empty_rows), len(null_rows)) == (
        len(make_edge_case_documents()),
        0,
        2,
    )
    assert all(
        0 <= row.score <= 1 and row.held_out is not None
        for row in edge_case_rows + null_rows
    )


def test_extracts_text_from_all_edge_case_pages(spark, unusual):
    edge_case_rows, empty_rows, null_rows = collect_query_results(
        spark, queries.page_main_texts, unusual
    )
    assert (len(edge_case_rows), empty_rows, null_rows) == (
        len(make_edge_case_pages()),
        [],
        [(None, None, "", 0)] * 2,
    )
    lengths = {row.page_id: row.n_chars for row in edge_case_rows}
    assert (lengths[0], lengths[1], lengths[8]) == (0, 0, 2_000_000 - 4)


def test_source_mix_respects_limits_for_edge_case_documents(spark, unusual):
    edge_case_rows, empty_rows, null_rows = collect_query_results(
        spark, queries.source_mix, unusual
    )
    assert (len(edge_case_rows), empty_rows, null_rows) == (
        len(make_edge_case_documents()),
        [],
        [(None, 0, 0, 0.0, 0, None, 0)] * 2,
    )
    assert all(
        row.taken == row.copies * row.size and 0 <= row.copies <= 3
        for row in edge_case_rows
    )
    assert sum(
        {row.source: row.target for row in edge_case_rows}.values()
    ) == pytest.approx(sum(row.size for row in edge_case_rows))


def test_training_sequences_include_all_edge_case_documents(spark, unusual):
    edge_case_rows, empty_rows, null_rows = collect_query_results(
        spark, queries.training_sequences, unusual
    )
    assert {doc_id for row in edge_case_rows for doc_id in row.doc_ids} == {
        row[0] for row in make_edge_case_documents()
    }
    assert (empty_rows, [(row.n_tokens, row.doc_ids) for row in null_rows]) == (
        [],
        [(2, [None, None])],
    )
