"""Fixtures for the tokenizer under test and a reference implementation with the same vocabulary."""

import os

import pytest
import tokenizers

from deskflow.llm.tokenizer import Tokenizer


@pytest.fixture
def tokenizer():
    return Tokenizer.load()


@pytest.fixture(scope="session")
def independent_tokenizer():
    reference = tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )
    reference.encode_special_tokens = True
    return reference
