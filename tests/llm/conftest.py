"""Fixtures for the public tokenizers, as operator inputs and as ``tokenizers`` reference objects."""

import pytest
from tokenizers import Tokenizer

from deedbook.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from deedbook.llm.tokenizing import TokenizerFile


@pytest.fixture(scope="session", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def tokenizer(request) -> TokenizerFile:
    return TokenizerFile.read(request.param)


@pytest.fixture(scope="session")
def library(tokenizer) -> Tokenizer:
    return Tokenizer.from_str(tokenizer.definition)


@pytest.fixture(scope="session")
def library_ids(library):
    return lambda text: library.encode(text or "", add_special_tokens=False).ids
