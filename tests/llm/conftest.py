from collections.abc import Iterator

import pytest

from tillstar.session import overridden


@pytest.fixture
def scattered(spark, as_if_large) -> Iterator[None]:
    """Force the large-corpus code paths: no broadcast joins, several partitions and many Arrow batches in each."""
    settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        "spark.sql.shuffle.partitions": "4",
    }
    with overridden(spark, settings):
        yield
