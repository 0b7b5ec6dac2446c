import pytest

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
    write_corpus,
)


@pytest.fixture
def odd_docs(spark):
    """Return edge-case documents with extra columns whose names conflict with those the operators use."""
    return with_conflicting_columns(documents(spark, make_edge_case_rows()))


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    """Write the edge-case documents with unique IDs and return the corpus directory."""
    rows = [(index * 3, *row[1:]) for index, row in enumerate(make_edge_case_rows())]
    return write_corpus(tmp_path_factory.mktemp("corpus"), rows)


@pytest.fixture(params=["tiny_shop", "odd_corpus"])
def corpus(request):
    return request.getfixturevalue(request.param)
