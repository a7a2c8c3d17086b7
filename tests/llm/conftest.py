"""Small corpus fixtures shared by all operator tests."""

import pytest
from pyspark.sql import functions as F

from changestream.llm.tables import read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents


@pytest.fixture(scope="session")
def sample_docs(spark, sample_tables):
    """1,000 documents in four languages, including exact duplicates and near-duplicates."""
    return read_table(spark, str(sample_tables), "documents")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Edge-case texts, a duplicate row, an all-null row, and extra columns whose names collide with operator columns."""
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, EDGE_CASE_TEXTS[3]), (None, None)]
    colliding_columns = (
        "size",
        "score",
        "shard",
        "copies",
        "target",
        "p_toxic",
        "count",
        "row",
        "node",
        "rate",
        "a.b",
    )
    return documents(spark, rows).withColumns(
        dict.fromkeys(colliding_columns, F.lit("extra"))
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    """An empty DataFrame with the ``documents`` schema."""
    return documents(spark, [])
