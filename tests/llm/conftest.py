"""Shared fixtures for the corpus tests."""

import pytest
from tokenizers import Tokenizer

from rxsieve.llm.queries import WORD_TOKENIZER_FILE
from tests.llm.building import get_tokenizer_file


@pytest.fixture
def scattered(configure):
    """Use small partitions and Arrow batches and disable auto-broadcast, so groups span partitions and batches."""
    configure(
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "23",
        }
    )


@pytest.fixture(scope="session")
def word_ids():
    """Return a reference encoder that gets token ids directly from the tokenizers library."""
    tokenizer = Tokenizer.from_file(get_tokenizer_file(WORD_TOKENIZER_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
