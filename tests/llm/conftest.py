"""Shared settings and fixtures for the corpus tests."""

import pytest
from hypothesis import settings

from tripyard.llm import texts

settings.register_profile(
    "fixed", deadline=None, database=None, derandomize=True, max_examples=300
)
settings.load_profile("fixed")


@pytest.fixture
def small_blocks(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the block size so that even a tiny corpus is split into many blocks."""
    monkeypatch.setattr(texts, "BLOCK_BYTES", 2000)
