import pytest

from tests.llm.corpus import (
    QUESTION,
    make_edge_case_documents,
    make_edge_case_pages,
    write_corpus,
)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    benchmark = [
        (2, QUESTION),
        (10, QUESTION),
        (10, "34 = 46!"),
        (3, None),
        (4, "?!"),
        (None, "😀"),
    ]
    labels = [(n, n % 2) for n in range(30)] + [
        (1, 0),
        (100, 0),
        (101, None),
        (None, 1),
        (999, 1),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        make_edge_case_documents(),
        make_edge_case_pages(),
        benchmark,
        labels,
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty"), [], [], [], [])


@pytest.fixture(scope="session")
def null_corpus(tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("null"),
        *([(None,) * num_columns] * 2 for num_columns in (4, 3, 2, 2))
    )
