"""Shared tokenizer fixtures for the corpus tests."""

import os

import pytest
from tokenizers import Tokenizer

from tillsight.llm.tokens import DEFAULT_VOCABULARY, Encoder


@pytest.fixture(scope="session")
def encoder(spark) -> Encoder:
    return Encoder(spark)


@pytest.fixture(scope="session")
def plain_ids():
    """Return a function that encodes text to token IDs directly with the tokenizers library."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
