import pytest
from tokenizers import Tokenizer

from tallycast.llm.tokenizer import BroadcastTokenizer
from tests.llm.corpus import get_tokenizer_path


@pytest.fixture(scope="session")
def tokenizer(spark) -> BroadcastTokenizer:
    return BroadcastTokenizer(spark)


@pytest.fixture(scope="session")
def library() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path())
