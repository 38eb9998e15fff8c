"""Fixtures for the public tokenizer vocabularies, resolved from ``TOKENIZER_DIR``."""

import pytest

from nestlake.llm.encoding import resolve_tokenizer_path
from nestlake.llm.queries import COUNTING_TOKENIZER_FILE, TRAINING_TOKENIZER_FILE


@pytest.fixture(scope="session")
def byte_vocabulary() -> str:
    return resolve_tokenizer_path(COUNTING_TOKENIZER_FILE)


@pytest.fixture(scope="session")
def word_vocabulary() -> str:
    return resolve_tokenizer_path(TRAINING_TOKENIZER_FILE)
