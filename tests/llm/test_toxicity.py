"""Tests for the compression-based toxicity classifier, evaluated on held-out documents."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spindlewatch.llm.queries import toxicity_scores
from spindlewatch.llm.toxicity import fit_toxicity, score_toxicity
from spindlewatch.sources.tables import create_small_dataframe
from tests.llm import by_hand
from tests.llm.made_up import EDGE_CASE_ROWS, prose

LABELS_SCHEMA = "doc_id bigint, toxic int"


def rude(seed: int) -> str:
    """Generate text containing synthetic insults."""
    return f"{prose(seed, 20)} snarfwit {prose(seed + 1, 20)} Grobnoddle! {prose(seed + 2, 20)}"


@pytest.fixture(scope="module")
def model(spark, corpus):
    texts = [
        rude(3 * doc_id) if doc_id % 8 == 0 else prose(3 * doc_id)
        for doc_id in range(240)
    ]
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(240)]
    edge_case_labels = [
        (0, 0),
        (8, 1),
        (None, 1),
        (1, None),
        (2, 7),
        (240, 0),
        (999, 1),
    ]
    labels_df = create_small_dataframe(spark, labels + edge_case_labels, LABELS_SCHEMA)
    return fit_toxicity(
        corpus([*texts, None, (8, texts[8])]), labels_df, rows_per_class=100
    )


def test_only_toxic_windows_meet_compression_saving_threshold(model):
    windows = pa.array(["the snarfwit bace difo", "the gujel bace difo"])
    (toxic_saving, clean_saving), _ = model.dictionaries.savings(windows)
    assert toxic_saving >= model.least_saving > clean_saving


def test_classifies_unseen_documents_using_full_text(model, corpus):
    long_text = prose(1, 3000)
    texts = [
        rude(5000),
        prose(5000),
        long_text,
        long_text + " snarfwit grobnoddle bace difo" * 40,
    ]
    scores = [
        row.toxicity for row in sorted(score_toxicity(corpus(texts), model).collect())
    ]
    assert [score >= 0.3 for score in scores] == [True, False, False, True]


def test_clean_words_in_duplicated_toxic_text_are_not_learned_as_toxic(spark, corpus):
    texts = [
        *map(prose, range(100)),
        *map(rude, range(300, 360, 3)),
        *[f"{rude(0)} tulip"] * 60,
    ]
    labels_df = create_small_dataframe(
        spark, [(n, int(n >= 100)) for n in range(len(texts))], LABELS_SCHEMA
    )
    dictionaries = fit_toxicity(corpus(texts), labels_df).dictionaries
    (toxic_saving, clean_saving), _ = dictionaries.savings(
        pa.array(["snarfwit", "tulip"])
    )
    assert toxic_saving > clean_saving == 0


def test_edge_case_rows_score_as_non_toxic(model, odd_docs):
    rows = score_toxicity(odd_docs, model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(0 <= row.toxicity < 0.3 and row.toxic == "toxic" for row in rows)


@pytest.mark.parametrize("labels", [[], [(5, 1)]])
def test_scores_are_zero_when_a_training_class_is_missing(
    spark, odd_docs, corpus, labels
):
    model = fit_toxicity(odd_docs, create_small_dataframe(spark, labels, LABELS_SCHEMA))
    assert {row.toxicity for row in score_toxicity(odd_docs, model).collect()} == {0}
    assert score_toxicity(corpus([]), model).collect() == []


def test_scores_equal_class_prior_when_labelled_texts_have_no_words(spark, odd_docs):
    model = fit_toxicity(
        odd_docs, create_small_dataframe(spark, [(1, 1), (2, 0)], LABELS_SCHEMA)
    )
    assert {row.toxicity for row in score_toxicity(odd_docs, model).collect()} == {0.5}


def test_held_out_precision_and_recall(spark, data_root):
    labels = pq.read_table(f"{data_root}/sf0.1/labels.parquet").to_pylist()
    held_out_labels = {
        row["doc_id"]: row["toxic"]
        for row in labels
        if by_hand.held_out(row["doc_id"], 4)
    }
    rows = toxicity_scores(spark, f"{data_root}/sf0.1").collect()
    assert all(row.held_out == by_hand.held_out(row.doc_id, 4) for row in rows)
    flagged_labels = [
        held_out_labels[row.doc_id]
        for row in rows
        if row.predicted and row.doc_id in held_out_labels
    ]
    assert sum(flagged_labels) / len(flagged_labels) > 0.9
    assert sum(flagged_labels) / sum(held_out_labels.values()) > 0.9
