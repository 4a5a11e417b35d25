import pytest


@pytest.fixture(scope="session")
def texts(spark):
    """Make a table of (doc_id, text) rows, with further columns that the operators may use as names."""
    def make(rows):
        return spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, score string, keys int")
    return make
