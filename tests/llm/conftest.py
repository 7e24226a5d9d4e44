import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from moodwire.llm.tokenization import DEFAULT_TOKENIZER, END_ID, DocumentEncoder


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    """Run a test twice: once with broadcast joins and once with shuffle joins."""
    if request.param == "shuffled":
        request.getfixturevalue("without_broadcasts")


@pytest.fixture
def many_tasks(settings):
    """Disable AQE partition coalescing so that small shuffle partitions stay separate."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def encoder(spark) -> DocumentEncoder:
    return DocumentEncoder.load(spark)


@pytest.fixture(scope="session")
def plain_ids(tokenizer_dir):
    """Return a reference encoder that calls the tokenizer directly and appends `END_ID`."""
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / DEFAULT_TOKENIZER))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]
