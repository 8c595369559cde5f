"""Test suffix-array deduplication against a brute-force sliding-window reference."""

import hashlib
import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from popatlas.llm.queries import repeated_passages
from popatlas.llm.repeats import (
    _emit_anchors,
    _merge_runs_by_document,
    _find_shared_anchors,
    _find_candidate_windows,
    remove_duplicate_substrings,
)
from popatlas.llm.suffix_sort import deep_shallow_ranks
from tests.compare import assert_same_rows, rows, table
from tests.llm.samples import documents, prose, with_conflicting_columns


def expected_cuts(docs: list[tuple], window: int) -> dict:
    seen, cuts = set(), {}
    for doc_id, text in sorted(set(docs), key=lambda doc: (doc[0] is None, doc[0])):
        content = (text or "").encode()
        removal_mask = bytearray(len(content))
        for start in range(len(content) - window + 1):
            if (substring := content[start : start + window]) in seen:
                removal_mask[start : start + window] = b"\1" * window
            seen.add(substring)
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(content)), removal_mask.__getitem__
            )
            if is_removed
        ]
        spans = [{"start": run[0], "stop": run[-1] + 1} for run in runs]
        cuts[doc_id] = spans, bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )
    return cuts


def assert_cuts_match_reference(df, docs: list[tuple], window: int, **options):
    actual = rows(remove_duplicate_substrings(df, min_length=window, **options))
    expected = expected_cuts(docs, window)
    assert len(actual) == len(docs)
    for row in actual:
        assert (row["removed_spans"], row["kept_bytes"]) == expected[row["doc_id"]]
        content = bytearray((row["text"] or "").encode())
        for span in row["removed_spans"]:
            content[span["start"] : span["stop"]] = b"\xff" * (
                span["stop"] - span["start"]
            )
        assert row["kept_text"] == content.decode(errors="ignore")
    return actual


@settings(deadline=None, max_examples=60)
@for_all(
    st.integers(0, 10**6),
    st.sampled_from([8, 21, 33, 100]),
    st.integers(1, 60),
    st.integers(1, 40),
)
def test_deep_shallow_ranks_match_builtin_sort(seed, prefix_length, period, n_groups):
    rng = np.random.default_rng(seed)
    text = np.resize(rng.integers(0, 3, period, dtype=np.uint8) * 127, 1500)
    text[rng.integers(0, len(text), 20)] = rng.integers(0, 256, 20)
    groups = np.array_split(rng.permutation(len(text) - prefix_length + 1), n_groups)
    expected = []
    for starts in groups:
        prefixes = [text[start : start + prefix_length].tobytes() for start in starts]
        sorted_prefixes, rank_offset = sorted(prefixes), len(expected)
        expected += [rank_offset + sorted_prefixes.index(prefix) for prefix in prefixes]
    group_sizes = np.array([len(starts) for starts in groups])
    assert (
        deep_shallow_ranks(
            text, np.concatenate(groups), group_sizes, prefix_length
        ).tolist()
        == expected
    )


@pytest.mark.scenario
def test_repeated_passages_report_matches_reference(spark, given):
    docs = [(row["doc_id"], row["text"]) for row in table(given, "documents")]
    cuts = expected_cuts(docs, 100)
    expected = [
        {
            "doc_id": doc_id,
            "n_bytes": len((text or "").encode()),
            "n_removed": len((text or "").encode()) - len(cuts[doc_id][1]),
            "n_spans": len(cuts[doc_id][0]),
            "kept_sha256": hashlib.sha256(cuts[doc_id][1]).hexdigest(),
        }
        for doc_id, text in docs
    ]
    assert_same_rows(rows(repeated_passages(spark, given)), expected)


@pytest.mark.scenario
def test_handles_edge_case_rows(spark):
    passage = prose(1, 40)
    long_text = prose(2, 40_000)
    docs = [
        (-5, f"é{passage}é"),
        (1, f"©{passage}è"),
        (2, None),
        (3, ""),
        (4, "a" * 99),
        (5, "a" * 101),
        (6, "ab" * 50_000),
        (7, long_text + long_text[70_000:90_000]),
        (8, prose(3, 30)),
        (8, prose(3, 30)),
        (9, passage[:60]),
        (10, passage[60:]),
        (None, prose(3, 30) + " and more"),
    ]
    actual = assert_cuts_match_reference(
        with_conflicting_columns(documents(spark, docs), "KEPT_TEXT"), docs, 100
    )
    assert {row["spans"] for row in actual} == {"extra"} and "KEPT_TEXT" not in actual[
        0
    ]


@pytest.mark.scenario
@pytest.mark.parametrize("window", [12, 100])
def test_splitting_skewed_buckets_preserves_matches(spark, window):
    rng = random.Random(window)
    shared_text = prose(4, window // 8 + 1)
    noise = [
        "".join(rng.choices("ab", k=rng.randint(0, window // 2))) for _ in range(300)
    ]
    docs = [(n, noise[n] + shared_text + noise[-n]) for n in range(300)]
    assert_cuts_match_reference(documents(spark, docs), docs, window, bucket_pieces=3)


@pytest.mark.scenario
def test_deduplicates_passage_across_texts_with_same_id(spark):
    passage = prose(5, 30)
    actual = rows(
        remove_duplicate_substrings(
            documents(spark, [(1, f"<{passage}>"), (1, f"[{passage}]")])
        )
    )
    assert sorted(len(row["kept_text"]) for row in actual) == [2, len(passage) + 2]


@pytest.mark.scenario
def test_empty_table(spark):
    assert rows(remove_duplicate_substrings(documents(spark, []))) == []


def wrap_in_noise(seed: int, text: str) -> bytes:
    """Return the encoded text padded on both sides with deterministic synthetic noise."""
    noise = hashlib.shake_128(bytes([seed])).hexdigest(120)
    return (noise[:120] + text + noise[120:]).encode()


@pytest.mark.scenario
def test_short_common_phrase_yields_no_candidate_windows(spark):
    texts = [(n, 0, wrap_in_noise(n, prose(n % 8, 40)[:50])) for n in range(64)]
    assert (
        rows(
            _find_candidate_windows(
                spark.createDataFrame(texts, "doc bigint, tie bigint, text binary"), 100
            )
        )
        == []
    )


def test_candidate_windows_are_independent_of_shard_count():
    texts = [wrap_in_noise(n, prose(n % 8, 40) if n < 16 else "") for n in range(24)]
    batch = pa.record_batch({"doc": range(-4, 20), "tie": [-7] * 24, "text": texts})

    def partition_by_shard(records: pa.Table) -> list[pa.Table]:
        return [
            records.filter(pc.field("shard") == shard)
            for shard in records["shard"].unique()
        ]

    def find_candidates(n_shards: int) -> list[dict]:
        anchors = pa.Table.from_batches(_emit_anchors(batch, 100, n_shards))
        shared_anchors = pa.concat_tables(
            _find_shared_anchors(shard, n_shards)
            for shard in partition_by_shard(anchors)
        )
        return (
            pa.concat_tables(
                map(_merge_runs_by_document, partition_by_shard(shared_anchors))
            )
            .sort_by("doc")
            .to_pylist()
        )

    assert [row["doc"] for row in find_candidates(1)] == list(range(-4, 12))
    assert find_candidates(300) == find_candidates(1)


@pytest.mark.scenario
def test_identical_rows_are_treated_as_one_document(spark):
    docs = [(1, prose(6, 300))] * 3 + [(2, prose(6, 300)[400:900])] * 2
    assert_cuts_match_reference(documents(spark, docs).repartition(3), docs, 100)
