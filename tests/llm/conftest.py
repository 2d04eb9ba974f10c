import os
from pathlib import Path

import pytest

from tests.llm.samples import Corpus


@pytest.fixture(scope="session")
def corpus(spark):
    """Return the 1,000-document corpus with its labels, benchmark, pages and conversations."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return Corpus(spark, Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def make_corpus(spark, tmp_path_factory):
    """Return a factory that builds a corpus from per-table rows. Omitted tables are empty."""
    return lambda **tables: Corpus.build(
        spark, tmp_path_factory.mktemp("corpus"), **tables
    )
