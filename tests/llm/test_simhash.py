"""Test SimHash grouping against a brute-force pairwise comparison of reference fingerprints."""

import random
import re

import numpy as np
import pytest
import xxhash

from popatlas.llm.gray_index import GrayIndex, gray_rank
from popatlas.llm.queries import simhash_duplicates
from popatlas.llm.simhash import (
    drop_near_duplicates,
    find_hamming_links,
    group_by_simhash,
)
from popatlas.runtime import create_local_table
from tests.compare import assert_same_rows, rows, table
from tests.llm.graphs import find_min_reachable_ids
from tests.llm.samples import documents, prose, with_conflicting_columns


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def brute_force_close_pairs(
    codes: list[int], max_distance: int
) -> set[tuple[int, int]]:
    return {
        (a, b)
        for b in range(len(codes))
        for a in range(b)
        if (codes[a] ^ codes[b]).bit_count() <= max_distance
    }


def expected_groups(docs: list[tuple]) -> list[dict]:
    codes = [reference_fingerprint(text) for _, text in docs]
    component_ids = find_min_reachable_ids(
        [doc_id for doc_id, _ in docs], brute_force_close_pairs(codes, 4)
    )
    return [
        {"doc_id": doc_id, "fingerprint": f"{code:016x}", "component_id": component_id}
        for (doc_id, _), code, component_id in zip(docs, codes, component_ids)
    ]


def generate_clustered_fingerprints(seed: int, n_codes: int) -> list[int]:
    rng = random.Random(seed)
    codes = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(n_codes // 5))]
    while len(codes) < n_codes:
        codes.append(
            rng.choice(codes)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(3, 6)))
        )
    return sorted(set(codes))


def test_adjacent_gray_codes_differ_in_one_bit():
    codes = np.arange(1024, dtype=np.uint64)
    sorted_codes = codes[np.argsort(gray_rank(codes))]
    assert set(np.bitwise_count(sorted_codes[1:] ^ sorted_codes[:-1])) == {1}


@pytest.mark.parametrize("n_codes", [2, 17, 700])
def test_index_close_pairs_match_brute_force(n_codes):
    codes = generate_clustered_fingerprints(n_codes, n_codes)
    index = GrayIndex(np.array(codes, np.uint64), [(2**64 - 1, 4)])
    actual_pairs = [pair for a, b in index.close_pairs() for pair in zip(a, b)]
    assert sorted(tuple(sorted(pair)) for pair in actual_pairs) == sorted(
        brute_force_close_pairs(codes, 4)
    )
    assert index.roots().tolist() == find_min_reachable_ids(
        list(range(len(codes))), actual_pairs
    )


def test_pairs_within_a_known_group_are_skipped():
    codes = np.arange(256, dtype=np.uint64)
    groups = (codes >= 200).astype(int)
    index = GrayIndex(codes, [(2**64 - 1, 2)])
    index.skip_within(groups)
    actual_pairs = sorted(
        tuple(sorted(pair)) for a, b in index.close_pairs() for pair in zip(a, b)
    )
    assert actual_pairs == sorted(
        (a, b)
        for a, b in brute_force_close_pairs(codes.tolist(), 2)
        if groups[a] != groups[b]
    )


@pytest.mark.scenario
@pytest.mark.parametrize(
    "distance, block_codes", [(4, 10_000), (4, 100), (6, 10_000), (0, 10_000)]
)
def test_hamming_links_yield_same_components_as_brute_force(
    spark, distance, block_codes
):
    codes = generate_clustered_fingerprints(distance, 1200)
    signed_codes = np.array(codes, np.uint64).view(np.int64).tolist()
    links = rows(
        find_hamming_links(
            create_local_table(spark, zip(signed_codes), "code bigint"),
            distance,
            block_codes,
        )
    )
    actual_pairs = {
        (signed_codes.index(link["a"]), signed_codes.index(link["b"])) for link in links
    }
    assert find_min_reachable_ids(codes, actual_pairs) == find_min_reachable_ids(
        codes, brute_force_close_pairs(codes, distance)
    )


@pytest.mark.scenario
def test_simhash_duplicates_match_reference(spark, given):
    docs = [(row["doc_id"], row["text"]) for row in table(given, "documents")]
    assert_same_rows(rows(simhash_duplicates(spark, given)), expected_groups(docs))


@pytest.mark.scenario
def test_handles_edge_case_rows(spark):
    text, long_text = prose(1, 900), prose(2, 50_000)
    docs = [
        (1, None),
        (2, ""),
        (3, " \n\x0b"),
        (4, "One TWO"),
        (5, "one\ttwo"),
        (6, "É"),
        (7, "é"),
        (8, text),
    ]
    docs += [
        (8, text),
        (9, text + " more"),
        (None, text),
        (None, "alone\xa0here"),
        (10, long_text),
        (10, "other words"),
    ]
    df = with_conflicting_columns(documents(spark, docs), "code", "component")
    assert_same_rows(rows(group_by_simhash(df)), expected_groups(docs))
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert sorted(row["doc_id"] or 0 for row in rows(deduplicated_df)) == [
        0,
        1,
        4,
        6,
        7,
        8,
        10,
        10,
    ]


@pytest.mark.scenario
def test_empty_table(spark):
    assert rows(group_by_simhash(documents(spark, []))) == []
