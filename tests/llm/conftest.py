import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from nightmart.llm.vocabulary import Vocabulary, default_tokenizer_file


@pytest.fixture(scope="session")
def sample_texts(small_sample) -> list[tuple[int, str]]:
    table = pq.read_table(
        small_sample / "documents.parquet", columns=["doc_id", "text"]
    )
    return [tuple(row.values()) for row in table.to_pylist()]


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary()


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(default_tokenizer_file()))
