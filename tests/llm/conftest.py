from pathlib import Path

import pytest

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, Document, read_stored_rows


@pytest.fixture(scope="session")
def corpus_tables(data_dir) -> Path:
    return data_dir / "sf0.001"


@pytest.fixture(scope="session")
def corpus(corpus_tables) -> list[Document]:
    """Return the documents from the smallest sample dataset plus the edge cases."""
    return (
        read_stored_rows(corpus_tables, "documents", "doc_id", "text")
        + EDGE_CASE_DOCUMENTS
    )


@pytest.fixture
def small_blocks(monkeypatch):
    """Reduce the block size so that a few dozen texts span multiple blocks and lanes."""
    monkeypatch.setattr("tallyflow.llm.similarity_links.BLOCK_ITEMS", 12)
