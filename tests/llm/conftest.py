import os

import pytest

from footfall.llm import blocks, queries


@pytest.fixture(scope="session")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return queries.vocabulary()


@pytest.fixture(scope="session")
def corpus(sample_tables):
    return str(sample_tables / "sf0.01")


@pytest.fixture(scope="session")
def corpus_texts(spark, corpus):
    return dict(
        queries.read_corpus_table(spark, corpus, "documents")
        .select("doc_id", "text")
        .collect()
    )


@pytest.fixture(params=["direct", "relayed"])
def either_route(request, monkeypatch):
    """Run a test on both the direct code path and the relayed path normally used only for very large corpora."""
    if request.param == "relayed":
        monkeypatch.setattr(blocks, "DIRECT_PARTITIONS", 0)
