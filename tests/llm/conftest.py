from __future__ import annotations

import pytest

from tests.llm.corpora import write_empty_corpus, write_edge_case_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_corpus(tmp_path_factory.mktemp("odd-corpus"))


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_empty_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(params=["medium_dir", "odd_corpus", "empty_corpus"])
def corpus(request: pytest.FixtureRequest) -> str:
    """Corpus directory, parametrized over the standard, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)
