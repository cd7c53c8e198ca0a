"""Small tables made up for these tests; nothing in them is real."""

import pytest
from samples import prose

@pytest.fixture(scope="session")
def odd_rows():
    """Rows with NULLs, empty and blank texts, repeated rows, a repeated id and a very long text."""
    return [(1, prose(1, 60), "a"), (2, None, "a"), (3, "", None), (4, " \t\n", "b"), (5, prose(2, 40), None), (5, prose(2, 40), None),
            (None, prose(3, 30), "b"), (None, None, None), (7, prose(4, 30_000), "b"), (8, "one", ""), (9, "é ü x", "é")]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, "doc_id bigint, text string, source string").repartition(3).cache()
