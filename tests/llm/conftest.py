"""Fixtures for small corpora with edge-case rows."""

import pytest

from tests.llm.corpora import documents, edge_case_documents


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    return edge_case_documents()


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows, tmp_path_factory):
    """Return the edge-case documents, stored in three Parquet files.

    Includes extra columns whose names collide with the operators' internal columns.
    """
    path = str(tmp_path_factory.mktemp("corpus") / "documents.parquet")
    documents(spark, odd_rows, clashing=True).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])
