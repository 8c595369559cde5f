"""Test quality metrics against a pure-Python reference, and the label model against simulated and dataset labels."""

import re
from collections import Counter

import numpy as np
import pytest

from popatlas.llm.quality import assess_quality, drop_low_quality, fit_label_model
from popatlas.llm.queries import document_quality
from tests.compare import select_columns, rows, table
from tests.llm.samples import documents, prose, with_conflicting_columns

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def assert_quality_metrics(row: dict, text: str | None) -> None:
    words = WORD_PATTERN.findall(text or "")
    lines = list(filter(WORD_PATTERN.search, (text or "").split("\n")))
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    expected = {
        "n_words": len(words),
        "word_chars": len("".join(words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }
    assert select_columns(row, *expected) == expected
    assert row["kept"] == (not row["base_failed"] and row["quality"] >= 0.5)


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.6])
    true_labels = np.where(rng.random((100_000, 1)) < 0.75, 1, -1)
    votes = (
        true_labels
        * np.where(rng.random((len(true_labels), 5)) < accuracies, 1, -1)
        * (rng.random((len(true_labels), 5)) < 0.7)
    )
    model = fit_label_model(Counter(map(tuple, votes.tolist())), 5)
    assert model.good_share == pytest.approx(0.75, abs=0.01)
    assert model.right_on_good + model.right_on_bad == pytest.approx(
        [*accuracies] * 2, abs=0.02
    )


@pytest.mark.scenario
def test_document_quality_matches_reference_metrics_and_labels(spark, given):
    results_by_id = {row["doc_id"]: row for row in rows(document_quality(spark, given))}
    for row in table(given, "documents"):
        assert_quality_metrics(results_by_id[row["doc_id"]], row["text"])
    labeled_results = [
        (row["quality"], results_by_id[row["doc_id"]]) for row in table(given, "labels")
    ]
    for label in (0, 1):
        is_correct = [
            row["kept"] == label
            for true_label, row in labeled_results
            if true_label == label and not row["base_failed"]
        ]
        assert np.mean(is_correct) > 0.97


@pytest.mark.scenario
def test_single_negative_vote_does_not_reject_document(spark):
    # Synthetic, deliberately corrupted texts.
    corrupted_docs = [
        (100 + n, prose(100 + n, 80).replace(" ", "### ")) for n in range(15)
    ]
    duplicate_lines_text = "\nOh no.\n".join(
        prose(200 + n, 30) + "\nOh no." for n in range(8)
    )
    docs = (
        [(n, prose(n, 120)) for n in range(60)]
        + corrupted_docs
        + [(200, duplicate_lines_text)]
    )
    results_by_id = {
        row["doc_id"]: row for row in rows(assess_quality(documents(spark, docs)))
    }
    assert results_by_id[200]["votes"].count(-1) == 1
    assert {doc_id for doc_id, row in results_by_id.items() if not row["kept"]} == {
        doc_id for doc_id, _ in corrupted_docs
    }


@pytest.mark.scenario
def test_handles_edge_case_rows(spark):
    long_text = prose(1, 100_000)
    texts = [
        None,
        "",
        " \n",
        "a " * 8,
        "a " * 9,
        "x\n \nx\n \nx \r\n😀 <\xa0>",
        long_text + " " + long_text[:999],
        prose(2, 50),
    ]
    docs = [*enumerate(texts), (7, texts[7]), (None, prose(3, 20))]
    df = with_conflicting_columns(
        documents(spark, docs), "kept", "N_WORDS", "hashes", "document"
    )
    results = rows(assess_quality(df))
    assert len(results) == len(docs)
    for row in results:
        assert_quality_metrics(row, row["text"])
    filtered_df = drop_low_quality(df)
    assert filtered_df.columns == df.columns
    assert Counter(
        row["doc_id"] for row in rows(filtered_df) if row["kept"] == "extra"
    ) == {6: 1, 7: 2, None: 1}


@pytest.mark.scenario
def test_empty_table(spark):
    assert rows(assess_quality(documents(spark, []))) == []
