import pytest
from tokenizers import Tokenizer

from civicspark.llm.queries import TOKENIZER_FILE
from civicspark.llm.tokens import Encoding


@pytest.fixture(scope="session")
def corpus_folder(data_root):
    """Path to a sample corpus of 1,000 documents with labels and embeddings."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def encoding():
    return Encoding.from_file(TOKENIZER_FILE, end_id=1)


@pytest.fixture(scope="session")
def ids_of(encoding):
    """Reference encoder that calls the tokenizer directly and appends the EOS token ID."""
    tokenizer = Tokenizer.from_str(encoding.definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
