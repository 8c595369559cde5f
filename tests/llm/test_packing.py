"""Tests for sequence packing: each token is in exactly one piece, sequences fit the capacity, and padding is low."""

import os
import struct
import subprocess
import sys
import zlib
from collections import defaultdict
from functools import cache
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from popatlas.llm.cutting_stock import (
    find_best_patterns,
    solve_relaxation,
    whole_patterns,
)
from popatlas.llm.packing import (
    assemble_sequences,
    assign_pieces_to_sequences,
    pack_documents,
)
from popatlas.llm.queries import PACKING_TOKENIZER, packed_pieces
from popatlas.llm.tokenizing import CachingEncoder
from popatlas.runtime import create_local_table
from tests.compare import rows, table
from tests.llm.samples import documents, prose, with_conflicting_columns

FRAGMENTS = st.sampled_from(
    [*"   \n\x0b\x1c\xa0'sΣİ1.\u0301语😀", "<|endoftext|>"]
) | st.characters(max_codepoint=0x260)


@cache
def encoders(name: str) -> tuple[Tokenizer, CachingEncoder]:
    path = Path(os.environ["TOKENIZER_DIR"], name)
    return Tokenizer.from_file(str(path)), CachingEncoder(path.read_bytes())


def pack_token_ids(text: str | None) -> bytes:
    ids = [
        *encoders(PACKING_TOKENIZER)[0]
        .encode(text or "", add_special_tokens=False)
        .ids,
        1,
    ]
    return struct.pack(f"<{len(ids)}I", *ids)


def assert_packing_and_get_padding(pieces: list[dict], capacity: int) -> float:
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert (
            piece["offset"] == sequence_lengths[piece["sequence_id"]]
            and piece["length"] > 0
        )
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return 1 - sum(sequence_lengths.values()) / capacity / len(sequence_lengths)


@settings(deadline=None, max_examples=150)
@for_all(
    st.lists(st.lists(FRAGMENTS, max_size=25).map("".join), min_size=1, max_size=4),
    st.sampled_from([PACKING_TOKENIZER, "byte_bpe_50k.json"]),
)
def test_per_word_encoding_matches_full_text_encoding(texts, name):
    reference_tokenizer, encoder = encoders(name)
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    ids, counts = encoder.encode(pa.array(texts))
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_knapsack_pricing_matches_exhaustive_search():
    sizes = np.array([3, 4, 7, 11])
    prices = np.array([0.1, -0.2, 0.33, 0.5])
    patterns = np.array(
        [counts for counts in product(range(8), repeat=4) if sizes @ counts <= 23]
    )
    best_patterns = find_best_patterns(sizes, prices, 23)
    assert (best_patterns @ sizes <= 23).all()
    assert best_patterns @ prices == pytest.approx(
        [
            (patterns[patterns[:, size_index] > 0] @ prices).max()
            for size_index in range(4)
        ]
    )


def test_lp_relaxation_matches_textbook_optimum():
    # Chvátal, "Linear Programming", chapter 13.
    sizes = np.array([14, 31, 36, 45])
    demand = np.array([211, 395, 610, 97])
    patterns, pattern_counts = solve_relaxation(sizes, demand, 100, gap=0, slack=0)
    assert pattern_counts.sum() == pytest.approx(
        452.25
    ) and pattern_counts @ patterns == pytest.approx(demand)
    plan = whole_patterns(sizes, demand, 100)
    assert sum(count for _, count in plan) == 453
    assert sum(pattern * count for pattern, count in plan).tolist() == demand.tolist()


def test_solver_runs_in_new_process_after_fork():
    script = (
        "import subprocess, numpy as np; from popatlas.llm.cutting_stock import whole_patterns;"
        "subprocess.run('true', preexec_fn=int); whole_patterns(np.arange(1, 501), np.arange(500, 0, -1), 512)"
    )
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(__file__).parents[2],
        check=True,
        timeout=120,
    )


@pytest.mark.scenario
@pytest.mark.parametrize(
    "lengths, capacity, n_sequences, cuts",
    [
        (
            [51] * 600 + [27] * 600 + [26] * 600 + [22] * 600 + [24] * 600,
            100,
            900,
            False,
        ),
        ([1025] * 100, 2048, 51, True),
        ([1] * 3000, 2048, 2, False),
        ([1001, 1000, 1], 1001, 3, False),
    ],
    ids=["beyond first fit", "just over half", "below the grain", "odd capacity"],
)
def test_packs_adversarial_length_distributions(
    spark, lengths, capacity, n_sequences, cuts
):
    pieces_df = create_local_table(
        spark,
        [(n, n, size) for n, size in enumerate(lengths)],
        "piece int, turn int, length long",
    )
    parts = rows(assign_pieces_to_sequences(pieces_df, capacity, 0.005))
    assert_packing_and_get_padding(parts, capacity)
    assert (
        np.bincount(
            [part["piece"] for part in parts], [part["length"] for part in parts]
        ).tolist()
        == lengths
    )
    assert (
        len({part["sequence_id"] for part in parts}),
        len(parts) > len(lengths),
    ) == (n_sequences, cuts)


@pytest.mark.scenario
def test_packed_pieces_cover_documents_with_low_padding(spark, given):
    pieces = sorted(rows(packed_pieces(spark, given)), key=lambda piece: piece["start"])
    token_bytes_by_doc = {
        row["doc_id"]: pack_token_ids(row["text"]) for row in table(given, "documents")
    }
    byte_offsets = dict.fromkeys(token_bytes_by_doc, 0)
    for piece in pieces:
        token_bytes, start = (
            token_bytes_by_doc[piece["doc_id"]],
            byte_offsets[piece["doc_id"]],
        )
        byte_offsets[piece["doc_id"]] += 4 * piece["length"]
        assert (4 * piece["start"], 4 * piece["doc_tokens"]) == (
            start,
            len(token_bytes),
        )
        assert piece["ids_crc32"] == zlib.crc32(
            token_bytes[start : byte_offsets[piece["doc_id"]]]
        )
    assert byte_offsets == {
        doc_id: len(token_bytes) for doc_id, token_bytes in token_bytes_by_doc.items()
    }
    assert assert_packing_and_get_padding(pieces, 2048) < 0.01
    assert sum(piece["start"] % 2048 > 0 for piece in pieces) < 0.02 * len(
        token_bytes_by_doc
    )


@pytest.mark.scenario
def test_handles_edge_case_rows(spark):
    docs = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, prose(1, 60_000)),
        (4, "twice"),
        (4, "twice"),
    ]
    packed_df = pack_documents(
        with_conflicting_columns(documents(spark, docs), "length", "piece"),
        PACKING_TOKENIZER,
        1,
        capacity=512,
    )
    pieces = sorted(rows(packed_df), key=lambda piece: piece["start"])
    assert_packing_and_get_padding(pieces, 512)
    sequences = {
        row["sequence_id"]: row["token_bytes"]
        for row in rows(assemble_sequences(packed_df))
    }
    reconstructed = defaultdict(bytes)
    for piece in pieces:
        reconstructed[piece["doc_id"]] += sequences[piece["sequence_id"]][
            4 * piece["offset"] :
        ][: 4 * piece["length"]]
    assert reconstructed == {
        doc_id: pack_token_ids(text) * docs.count((doc_id, text))
        for doc_id, text in docs
    }


@pytest.mark.scenario
def test_handles_empty_table(spark):
    assert rows(pack_documents(documents(spark, []), PACKING_TOKENIZER, 1)) == []
