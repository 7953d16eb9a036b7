from collections.abc import Callable
from dataclasses import dataclass

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.llm.made_up import (
    COLLIDING_COLUMN_NAMES,
    DOCUMENT_SCHEMA,
    make_edge_case_documents,
)


@dataclass(frozen=True)
class Corpus:
    """A test corpus: a directory with ``documents`` and ``labels`` tables, plus the document rows in memory."""

    folder: str
    rows: list[tuple]

    @classmethod
    def read(cls, folder: str) -> "Corpus":
        return cls(
            folder,
            [
                tuple(row.values())
                for row in pq.read_table(f"{folder}/documents.parquet").to_pylist()
            ],
        )


@pytest.fixture(scope="session")
def write_corpus(table, tmp_path_factory) -> Callable[..., Corpus]:
    def write(documents, labels=()) -> Corpus:
        folder = tmp_path_factory.mktemp("corpus")
        table(documents, DOCUMENT_SCHEMA).write.parquet(f"{folder}/documents.parquet")
        table(labels, "doc_id long, quality int").write.parquet(
            f"{folder}/labels.parquet"
        )
        return Corpus.read(str(folder))

    return write


@pytest.fixture(scope="session")
def sample_corpus(data_root) -> Corpus:
    return Corpus.read(f"{data_root}/sf0.01")


@pytest.fixture(scope="session")
def odd_corpus(write_corpus) -> Corpus:
    return write_corpus(
        make_edge_case_documents(),
        [(7, 0), (13, 1), (13, 0), (14, None), (None, 1), (17, 0), (20, 1), (99, 1)],
    )


@pytest.fixture(scope="session")
def empty_corpus(write_corpus) -> Corpus:
    return write_corpus([])


@pytest.fixture(params=["sample", "odd", "empty"])
def corpus(request) -> Corpus:
    return request.getfixturevalue(f"{request.param}_corpus")


@pytest.fixture
def clashing(table) -> DataFrame:
    """Return the edge-case documents with extra columns, all set to 'mine', that collide with operator column names."""
    return table(make_edge_case_documents(), DOCUMENT_SCHEMA).withColumns(
        {name: lit("mine") for name in COLLIDING_COLUMN_NAMES}
    )


@pytest.fixture
def assert_passed_through() -> Callable[..., None]:
    """Return a check that a result built from ``clashing`` has unique column names and only its outputs changed."""

    def check(result_df: DataFrame, *output_columns: str) -> None:
        names = [name.lower() for name in result_df.columns]
        assert len(names) == len(set(names)) and set(output_columns) <= set(names)
        rows = result_df.toArrow().to_pylist()
        passthrough_columns = [
            name
            for name in COLLIDING_COLUMN_NAMES
            if name.lower() not in output_columns
        ]
        assert rows and all(
            row[name] == "mine" for row in rows for name in passthrough_columns
        )
        assert all(row[name] != "mine" for row in rows for name in output_columns)

    return check
