"""Test the toxicity classifier, including its held-out accuracy. The insults are synthetic test data."""

import zlib

import numpy as np
import pytest

from popatlas.llm.queries import (
    read_corpus_table,
    train_toxicity_model,
    toxicity_scores,
)
from popatlas.llm.subwords import (
    bag_of_subwords,
    predict_probabilities,
    train_subword_model,
)
from popatlas.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from popatlas.runtime import create_local_table
from tests.compare import rows, table
from tests.llm.samples import documents, prose, with_conflicting_columns

LABELS_SCHEMA = "doc_id bigint, toxic int"
TRAINING_EXAMPLES = [
    (
        n,
        prose(n, 30)
        + (" you wretched gnashwit " if n % 2 else " you ")
        + prose(-n, 20),
    )
    for n in range(80)
]


@pytest.fixture(scope="module")
def model():
    return train_subword_model(
        [text.encode() for _, text in TRAINING_EXAMPLES],
        [n % 2 for n, _ in TRAINING_EXAMPLES],
        n_buckets=2**18,
    )


def test_model_generalizes_to_unseen_misspellings(model):
    insults = ["", "WRETCHEDD gnashwitt", "wretchd gnashwits"]
    scores = predict_probabilities(
        [f"{prose(500, 25)} you {insult}".encode() for insult in insults],
        *model.log_odds(),
    )
    assert (scores >= 0.5).tolist() == [False, True, True]


def test_punctuation_does_not_affect_subwords_or_score(model):
    texts = [b"you wretched gnashwit", b"you...*wretched*_gnashwit!!!"]
    plain_score, punctuated_score = predict_probabilities(texts, *model.log_odds())
    assert punctuated_score == pytest.approx(plain_score)
    assert all(map(np.array_equal, *(bag_of_subwords(text, 2**18) for text in texts)))


def test_scores_match_softmax_of_mean_embedding(model):
    texts = [
        b"",
        b"a",
        b"gnashwit",
        b"\xff",
        (prose(1, 20_000) + " gnashwit" * 500).encode(),
        prose(2, 9).encode(),
    ]
    for text, score in zip(texts, predict_probabilities(texts, *model.log_odds())):
        buckets, frequencies = bag_of_subwords(text, len(model.embeddings))
        logits = (
            frequencies @ model.embeddings[buckets] @ model.weights + model.bias
        ).astype(float)
        assert score == pytest.approx(
            np.exp(logits[1] - np.logaddexp(*logits)), abs=1e-4
        )


@pytest.mark.scenario
def test_held_out_accuracy_meets_per_class_thresholds(spark, given):
    scores_by_id = {row["doc_id"]: row for row in rows(toxicity_scores(spark, given))}
    assert len(scores_by_id) == len(table(given, "documents"))
    for doc_id, row in scores_by_id.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
    labeled_scores = [
        (row["toxic"], scores_by_id[row["doc_id"]]) for row in table(given, "labels")
    ]
    for label, min_accuracy in ((0, 0.95), (1, 0.6)):
        is_correct = [
            row["predicted"] == label
            for true_label, row in labeled_scores
            if true_label == label and row["held_out"]
        ]
        assert np.mean(is_correct) >= min_accuracy


@pytest.mark.scenario
def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    models = []
    for flip in (0, 1):
        labels = [
            (n, n % 2 ^ (flip and zlib.crc32(str(n).encode()) % 5 == 0))
            for n, _ in TRAINING_EXAMPLES
        ]
        create_local_table(spark, labels, LABELS_SCHEMA).write.parquet(
            f"{tmp_path}/{flip}/labels.parquet"
        )
        assert read_corpus_table(spark, f"{tmp_path}/{flip}", "labels").count() == len(
            TRAINING_EXAMPLES
        )
        models.append(
            train_toxicity_model(
                documents(spark, TRAINING_EXAMPLES, 2 + flip), f"{tmp_path}/{flip}"
            )
        )
    assert all(map(np.array_equal, *models))


@pytest.mark.scenario
def test_handles_edge_case_rows(spark):
    labels = [(n, n % 2) for n, _ in TRAINING_EXAMPLES] * 2 + [
        (None, 1),
        (3, None),
        (100, 0),
        (999, 1),
    ]
    edge_cases = [
        (100, None),
        (101, ""),
        (None, "wretched gnashwit"),
        (102, prose(7, 200_000)),
        *TRAINING_EXAMPLES[:2],
    ]
    df = with_conflicting_columns(
        documents(spark, TRAINING_EXAMPLES + edge_cases), "score", "predicted", "label"
    )
    fitted_model = fit_toxicity_model(
        df, create_local_table(spark, labels, LABELS_SCHEMA), sample_rows=30
    )
    scores_by_id = {
        row["doc_id"]: row for row in rows(score_toxicity(df, fitted_model))
    }
    assert [scores_by_id[doc_id]["predicted"] for doc_id, _ in edge_cases] == [
        0,
        0,
        1,
        0,
        0,
        1,
    ]
    assert scores_by_id[100]["score"] == scores_by_id[101]["score"]
    filtered_df = drop_toxic(df, fitted_model)
    assert (
        filtered_df.columns == df.columns
        and [row["score"] for row in rows(filtered_df)] == ["extra"] * 44
    )


@pytest.mark.scenario
def test_model_fitted_without_labels_drops_no_rows(spark):
    fitted_model = fit_toxicity_model(
        documents(spark, []), create_local_table(spark, [], LABELS_SCHEMA)
    )
    assert rows(score_toxicity(documents(spark, []), fitted_model)) == []
    assert drop_toxic(documents(spark, TRAINING_EXAMPLES), fitted_model).count() == len(
        TRAINING_EXAMPLES
    )
