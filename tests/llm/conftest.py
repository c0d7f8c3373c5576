import pytest

from jobloom.llm.chat_template import load_tokenizer
from jobloom.llm.piece_model import PieceModel
from tests.support import read_table_rows


@pytest.fixture(scope="session")
def piece_model():
    return PieceModel.load()


@pytest.fixture(scope="session")
def tokenizer():
    return load_tokenizer()


@pytest.fixture(scope="session")
def sample_documents(sample_dir) -> list[dict]:
    return sorted(
        read_table_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    )
