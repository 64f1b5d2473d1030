"""Small hand-made document tables; all texts here are made up for the tests."""

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def table(spark: SparkSession):
    """Build ``documents`` with odd extra columns whose names could clash with an operator's."""
    def build(rows):
        rows = [(i, t, "x", 1) for i, t in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, kept string, size int")
    return build
