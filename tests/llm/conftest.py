import pytest
from tokenizers import Tokenizer

from tierflow.llm.queries import TOKENIZER
from tierflow.llm.tokenizing import JsonTokenizer, tokenizer_file


@pytest.fixture(scope="session")
def tokenizer() -> JsonTokenizer:
    return JsonTokenizer.load(tokenizer_file(TOKENIZER))


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes a full text to reference token IDs using ``tokenizers``."""
    reference_tokenizer = Tokenizer.from_file(tokenizer_file(TOKENIZER))
    reference_tokenizer.encode_special_tokens = True
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
