import os
import random

import pytest

from tests.llm.corpus import documents, make_edge_case_rows, with_clashing_columns


@pytest.fixture
def dice():
    return random.Random(7)


@pytest.fixture
def odd_docs(spark):
    return with_clashing_columns(documents(spark, make_edge_case_rows()))


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture
def larger_data_dir():
    """Return the path to sample tables with enough labels to evaluate a classifier."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"
