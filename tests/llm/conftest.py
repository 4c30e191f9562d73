import pytest
from pyspark.sql import SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, size string, rank string, label string"


@pytest.fixture(scope="session")
def documents(spark: SparkSession):
    """Make a documents table; the extra columns clash with names the operators use inside."""

    def make(texts, sources=None):
        rows = [(i, t, None, sources[i] if sources else f"s{i % 3}", None, "x", None, "y") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCUMENTS)

    return make
