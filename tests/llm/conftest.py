import pytest
from tokenizers import Tokenizer

from campustally.llm.corpus import WORD_TOKENIZER
from campustally.llm.tokens import resolve_vocabulary_path


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return resolve_vocabulary_path(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def tokenize(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
