import os

import pytest

from flowsieve.llm import frames


@pytest.fixture
def in_small_pieces(like_a_cluster, monkeypatch):
    """Extend `like_a_cluster` by also splitting every batch into many small chunks."""
    monkeypatch.setattr(frames, "CHUNK_BYTES", 500)


@pytest.fixture(scope="session")
def tokenizer_dir():
    if not (path := os.environ.get("TOKENIZER_DIR")):
        pytest.fail(
            "Set TOKENIZER_DIR to the folder that holds byte_bpe_50k.json",
            pytrace=False,
        )
    return path
