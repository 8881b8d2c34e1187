"""Shared vocabulary and edge-case document fixtures for the corpus tests."""

import pytest
from tokenizers import Tokenizer

from reelsift.llm.queries import RANK_FILE, TOKENIZER_FILE
from reelsift.llm.vocabulary import (
    read_tiktoken_ranks,
    read_tokenizer,
    resolve_tokenizer_path,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, with_clashing_columns


@pytest.fixture(scope="session")
def ranks():
    return read_tiktoken_ranks(resolve_tokenizer_path(RANK_FILE))


@pytest.fixture(scope="session")
def vocabulary():
    return read_tokenizer(resolve_tokenizer_path(TOKENIZER_FILE))


@pytest.fixture(scope="session")
def library_ids():
    """Reference encoder that maps text to token IDs using the `tokenizers` library."""
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(TOKENIZER_FILE)))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_documents_df(spark, [])
