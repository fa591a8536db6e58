import os

import pytest


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    """Return the path to a dataset with 1,000 documents, their labels and sample web pages."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"
