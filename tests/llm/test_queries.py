"""Test each corpus query on typical, edge-case and empty tables."""

import zlib
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from nearpass.llm import queries, sql
from nearpass.session import run_concurrently
from tests.compare import assert_same_rows
from tests.llm.corpora import make_edge_case_rows, random_text, run_corpus_sql
from tests.tables import records


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_duplicate_groups, sql.EXACT_DUPLICATE_GROUPS_SQL),
        (queries.nearest_embeddings, sql.NEAREST_EMBEDDINGS_SQL),
        (queries.near_duplicate_groups, sql.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.archived_pages, sql.ARCHIVED_PAGES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, corpora, query, statement):
    def check_corpus(corpus_dir):
        assert_same_rows(
            query(spark, corpus_dir), run_corpus_sql(statement, corpus_dir)
        )

    run_concurrently(
        spark, [partial(check_corpus, corpus_dir) for corpus_dir in corpora]
    )


def test_unigram_baseline_matches_sql_and_neural_model_outperforms_it(spark, corpora):
    def check_corpus(corpus_dir):
        docs = pq.read_table(
            f"{corpus_dir}/documents.parquet", columns=["doc_id", "text"]
        )
        held_out_mask = [
            n is None or zlib.crc32(b"%d" % n) % 10 == 0
            for n in docs["doc_id"].to_pylist()
        ]
        split_docs = docs.append_column("held_out", pa.array(held_out_mask, pa.bool_()))
        scores = queries.language_model_scores(spark, corpus_dir).toArrow()
        assert_same_rows(
            scores.drop(["score"]),
            run_corpus_sql(
                sql.UNIGRAM_SCORES_SQL, corpus_dir, split_documents=split_docs
            ),
        )
        assert all(-1e9 < score < 0 for score in scores["score"].to_pylist())
        return [row for row in scores.to_pylist() if row["held_out"]]

    held_out_rows, *_ = run_concurrently(
        spark, [partial(check_corpus, corpus_dir) for corpus_dir in corpora]
    )
    gain_per_token = sum(
        row["score"] - row["base_score"] for row in held_out_rows
    ) / sum(row["n_tokens"] for row in held_out_rows)
    assert gain_per_token > 0.15


@pytest.mark.parametrize(
    ("query", "threshold"),
    [(queries.toxicity_scores, 0.7), (queries.quality_scores, 0.5)],
)
def test_classifiers_score_all_edge_case_rows_by_text(
    spark, odd_corpus, query, threshold
):
    rows = records(query(spark, odd_corpus))
    input_rows = make_edge_case_rows()["documents"]
    assert [row["doc_id"] for row in rows] == [row[0] for row in input_rows]
    assert list(rows[0]) == ["doc_id", "held_out", "score", "predicted"]
    score_by_text = {}
    for row, (doc_id, text, *_) in zip(rows, input_rows):
        assert 0 <= row["score"] <= 1 and row["predicted"] == (
            row["score"] >= threshold
        )
        assert row["held_out"] == (
            doc_id is None or zlib.crc32(b"%d" % doc_id) % 3 == 1
        )
        assert score_by_text.setdefault(text or "", row["score"]) == row["score"]


def test_boilerplate_removal_returns_all_edge_case_pages(spark, odd_corpus):
    rows = records(queries.pages_without_boilerplate(spark, odd_corpus))
    # This line appears on three of its host's twelve pages. It is not removed from pages without a host.
    boilerplate = ("http://a.example/x y", random_text(2, 300))
    expected = [
        "" if (url, html) == boilerplate else (html or "").strip()
        for _, url, html in make_edge_case_rows()["pages"]
    ]
    assert sorted(row["text"] for row in rows) == sorted(expected)
    assert sum(row["n_dropped"] for row in rows) == 3


def test_mixture_meets_per_source_token_budgets_on_edge_cases(spark, odd_corpus):
    rows = records(queries.source_mixture(spark, odd_corpus))
    token_budget = sum(
        len((text or "").split()) for _, text, *_ in make_edge_case_rows()["documents"]
    )
    for source in (None, "a", "b"):
        (weight,) = {row["weight"] for row in rows if row["source"] == source}
        token_counts = [row["n_tokens"] for row in rows if row["source"] == source]
        assert 0 <= sum(token_counts) - round(weight * token_budget) < max(token_counts)
    assert all(0 <= row["position"] <= 1 for row in rows)


@pytest.mark.parametrize(
    "query",
    [
        queries.source_mixture,
        queries.toxicity_scores,
        queries.pages_without_boilerplate,
        queries.token_digests,
        queries.quality_scores,
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_queries_handle_corpus_without_words(spark, wordless_corpus):
    expected_counts = {
        queries.exact_duplicate_groups: 3,
        queries.nearest_embeddings: 1,
        queries.near_duplicate_groups: 3,
        queries.source_mixture: 0,
        queries.language_model_scores: 3,
        queries.toxicity_scores: 3,
        queries.pages_without_boilerplate: 3,
        queries.archived_pages: 3,
        queries.token_digests: 3,
        queries.quality_scores: 3,
    }

    def count_rows(query):
        return query, len(query(spark, wordless_corpus).collect())

    assert (
        dict(
            run_concurrently(
                spark, [partial(count_rows, query) for query in expected_counts]
            )
        )
        == expected_counts
    )
