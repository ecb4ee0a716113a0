import pytest


@pytest.fixture(scope="module", autouse=True)
def forget_sample_tables(spark):
    """Clear the cache after each module, since Spark checks every query plan against all cached tables."""
    yield
    spark.catalog.clearCache()
