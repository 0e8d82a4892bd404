"""Shared fixtures that provide corpus directories."""

import pytest
from pyspark.sql import SparkSession

from tests.llm.corpora import make_edge_case_rows, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"), clashing=True, **make_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_corpus(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(scope="session")
def wordless_corpus(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    rows = [(None, None), (0, ""), (2, " ")]
    return write_corpus(
        tmp_path_factory.mktemp("wordless-corpus"),
        documents=[(doc_id, text, None, None, None) for doc_id, text in rows],
        labels=[(doc_id, 1, 1) for doc_id, _ in rows],
        pages=[(page_id, None, text) for page_id, text in rows],
        embeddings=[(0, [], None), (1, [], None), (50, None, None)],
    )


@pytest.fixture(scope="session")
def corpora(usual_tables: str, odd_corpus: str, empty_corpus: str) -> list[str]:
    return [usual_tables, odd_corpus, empty_corpus]
