import pytest
from tokenizers import Tokenizer

from cardscope.llm.queries import END_OF_DOCUMENT_ID, TOKENIZER
from cardscope.llm.tables import MAX_BROADCAST_BYTES
from cardscope.llm.tokens import tokenizer_path


@pytest.fixture(scope="session")
def vocabulary():
    return tokenizer_path(TOKENIZER)


@pytest.fixture(scope="session")
def ids_of(vocabulary):
    """Return a function that encodes a document's full text and appends the end-of-document token ID."""
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_OF_DOCUMENT_ID,
    ]


@pytest.fixture
def nothing_broadcast(setting, split_hot_keys):
    """Disable broadcast joins so small tables exercise the code paths for large tables."""
    setting(MAX_BROADCAST_BYTES.name, "1")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
