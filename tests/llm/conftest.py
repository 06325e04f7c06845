import pytest


@pytest.fixture
def rows(spark):
    """Make a table from tuples and a schema."""
    def make(data, schema):
        return spark.createDataFrame(data, schema)
    return make
