import pytest


@pytest.fixture
def documents(spark):
    """Factory of small document tables; doc_id counts from 0."""
    def make(*texts):
        return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return make
