"""Pipeline tests from raw documents to packed sequences. Insults and credentials are synthetic."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import arrow_udf

import corpus_pipeline
from spindlewatch.llm.batches import SLICE_BYTES
from tests.llm import by_hand
from tests.llm.made_up import EDGE_CASE_ROWS, prose

CLEAN_DOCS = {n: prose(n) for n in range(100, 200)}
TOXIC_DOCS = {
    n: f"{prose(n, 20)} snarfwit {prose(-n - 1, 20)} grobnoddle"
    for n in range(300, 360, 3)
}
DIRTY_DOCS = {
    1: f"Share this page\n{prose(1)}",
    2: f"Share this page\n{prose(2)}",
    3: f"{prose(2).upper()}\nShare this page",
    4: "Share this page",
    5: f"{prose(5)} password: hunter2hunter2",
}
EXPECTED_DOCS = CLEAN_DOCS | {
    1: DIRTY_DOCS[1],
    2: prose(2),
    5: f"{prose(5)} password: [REDACTED]",
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_DOCS | TOXIC_DOCS | DIRTY_DOCS
    documents = [
        {"doc_id": n, "text": text, "n_chars": len(text)} for n, text in texts.items()
    ]
    labels = [
        {"doc_id": n, "toxic": int(n in TOXIC_DOCS)} for n in CLEAN_DOCS | TOXIC_DOCS
    ]
    pq.write_table(pa.Table.from_pylist(documents), corpus_dir / "documents.parquet")
    pq.write_table(pa.Table.from_pylist(labels), corpus_dir / "labels.parquet")
    return str(corpus_dir)


def test_pipeline_applies_all_stages(spark, folder):
    packed = defaultdict(list)
    for segment in sorted(corpus_pipeline.run(spark, folder).collect()):
        packed[segment.doc_id] += np.frombuffer(segment.token_ids, "<u4").tolist()
    encoded = by_hand.token_ids(list(EXPECTED_DOCS.values()))
    assert packed == {doc_id: [*ids, 2] for doc_id, ids in zip(EXPECTED_DOCS, encoded)}


def test_updates_n_chars_after_masking(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    masked_df = corpus_pipeline.mask_secrets(spark, docs, folder)
    assert masked_df.dtypes == docs.dtypes
    assert all(row.n_chars == len(row.text) for row in masked_df.collect())


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_cleaning_stages_preserve_edge_case_rows_and_schema(
    spark, odd_docs, folder, name, stage
):
    expected = Counter(odd_docs.collect())
    if name == "simhash_near_dedup":
        expected = Counter(row for row in expected if row.doc_id not in (2, 3))
    cleaned_df = stage(spark, odd_docs, folder)
    assert cleaned_df.dtypes == odd_docs.dtypes
    assert Counter(cleaned_df.collect()) == expected


def test_packs_edge_case_rows(spark, odd_docs, folder):
    segments = (
        corpus_pipeline.pack(spark, odd_docs, folder).filter("start = 0").collect()
    )
    assert Counter(segment.doc_id for segment in segments) == Counter(
        n for n, _ in EDGE_CASE_ROWS
    )


def test_empty_corpus_produces_no_sequences(spark, folder, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(pq.read_table(f"{folder}/{name}")[:0], tmp_path / name)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_arrow_batch_size_is_bounded_for_long_texts(spark, folder):
    session = spark.newSession()
    docs = session.range(0, 200, 1, 1).selectExpr(
        "id AS doc_id", "repeat('a ', 50000) AS text"
    )
    batch_bytes = arrow_udf(lambda texts: pa.repeat(texts.nbytes, len(texts)), "bigint")
    sizes_df = corpus_pipeline.mask_secrets(session, docs, folder).select(
        batch_bytes("text")
    )
    assert max(size for (size,) in sizes_df.collect()) < 2 * SLICE_BYTES
