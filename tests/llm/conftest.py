from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from riskledger.llm.tokenizer import read_tokenizer_definition


@pytest.fixture(scope="session")
def definition() -> str:
    return read_tokenizer_definition()


@pytest.fixture(scope="session")
def library_ids(definition: str):
    """Return a reference encoder that gets token IDs directly from the tokenizers library."""
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
