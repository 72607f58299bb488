"""Fixtures that build small input tables for the corpus tests."""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.made_up import SCHEMAS


@pytest.fixture
def make_corpus(tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes row tuples, keyed by table name, to a new data folder.

    Omitted tables are empty and omitted values are null.
    """

    def write_corpus(**rows_by_table: list[tuple]) -> str:
        folder = tmp_path_factory.mktemp("corpus")
        for name, schema in SCHEMAS.items():
            rows = [dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])]
            pq.write_table(
                pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet"
            )
        return str(folder)

    return write_corpus
