import os

import pytest
from tokenizers import Tokenizer

from tests.llm import samples


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Edge cases: nulls in every column, empty and very long texts, duplicate rows and IDs, conflicting column names."""
    return samples.with_conflicting_columns(
        samples.documents(spark, samples.EDGE_CASE_ROWS)
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return samples.documents(spark, [])


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
