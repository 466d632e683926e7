"""Autouse fixtures for the corpus preparation tests."""

import pytest

from cardloom.llm import repeated_spans


@pytest.fixture(autouse=True)
def several_partitions(no_coalescing):
    """Prevent small inputs from being coalesced into one partition, which would hide partitioning bugs."""


@pytest.fixture(autouse=True)
def several_blocks(monkeypatch):
    """Split small corpora into multiple blocks to exercise cross-block repeat detection."""
    monkeypatch.setattr(repeated_spans, "MIN_BLOCK_BYTES", 1)
