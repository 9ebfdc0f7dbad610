"""Small corpus fixtures for the text operator tests. All text is synthetic."""

import pytest


@pytest.fixture(scope="session")
def corpus(spark):
    """Return a factory that builds a DataFrame (up to 3 partitions) from (doc_id, text) pairs."""

    def create_corpus(pairs):
        return spark.createDataFrame(list(pairs), "doc_id long, text string").coalesce(
            3
        )

    return create_corpus
