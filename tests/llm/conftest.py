"""Small corpus fixtures for the corpus operator tests."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.made_up import CONFLICTING_COLUMN_NAMES, EDGE_CASE_ROWS

_DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})


@pytest.fixture(scope="session")
def corpus(spark):
    """Build a documents DataFrame from (id, text) pairs, or from texts with IDs assigned from 0."""

    def make_corpus(rows, partitions: int = 2, session=spark):
        pairs = [
            row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
        ]
        records = [
            dict(zip(_DOCUMENT_SCHEMA.names, pair, strict=True)) for pair in pairs
        ]
        df = session.createDataFrame(pa.Table.from_pylist(records, _DOCUMENT_SCHEMA))
        return df.repartition(partitions, "doc_id")

    return make_corpus


@pytest.fixture(scope="session")
def odd_docs(corpus):
    """Return ``EDGE_CASE_ROWS`` with a null ``lang`` and extra columns set to their own names."""
    extra_cols = [
        f"'{name}' AS `{name}`" for name in (*CONFLICTING_COLUMN_NAMES, "dotted.name")
    ]
    return corpus(EDGE_CASE_ROWS).selectExpr(
        "*", "CAST(NULL AS string) AS lang", *extra_cols
    )


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str]:
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )
