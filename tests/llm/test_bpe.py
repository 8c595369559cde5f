"""Tests for byte-level BPE, using round trips and tiktoken's encoding of the full text as a reference."""

import base64
import hashlib
import os
import struct
from functools import cache
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from popatlas.llm.bpe import (
    SPLIT_PATTERN,
    BpeCodec,
    decode_tokens,
    encode_texts,
    read_vocabulary,
)
from popatlas.llm.queries import RANK_FILE, token_round_trip
from popatlas.runtime import create_local_table
from tests.compare import assert_same_rows, rows, table
from tests.llm.samples import documents, prose, with_conflicting_columns

RANKS_PATH = Path(os.environ["TOKENIZER_DIR"], RANK_FILE)


@cache
def library() -> tiktoken.Encoding:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, RANKS_PATH.read_bytes().splitlines())
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def codec(stretch_chars: int) -> BpeCodec:
    return BpeCodec(RANKS_PATH.read_bytes(), stretch_chars)


@settings(deadline=None, max_examples=300)
@for_all(
    st.text(" \n\t\r\x1c\x85\xa0　'slre1.é语。😀", max_size=60), st.sampled_from([1, 4])
)
def test_chunked_encoding_matches_full_text_encoding(text, stretch_chars):
    assert codec(stretch_chars).encode(
        text.encode()
    ).tolist() == library().encode_ordinary(text)


def test_round_trips_whitespace_run_too_long_for_tiktoken():
    text = b"a" + b" " * 1_200_000 + b"b"
    assert codec(2**16).decode(codec(2**16).encode(text)) == text


@pytest.mark.scenario
def test_round_trip_digests_match_reference(spark, given):
    expected = []
    for row in table(given, "documents"):
        ids = library().encode_ordinary(text := row["text"] or "")
        digests = {
            "ids_sha256": struct.pack(f"<{len(ids)}I", *ids),
            "decoded_sha256": text.encode(),
        }
        digests = {
            name: hashlib.sha256(content).hexdigest()
            for name, content in digests.items()
        }
        expected.append({"doc_id": row["doc_id"], "n_tokens": len(ids)} | digests)
    assert_same_rows(rows(token_round_trip(spark, given)), expected)


@pytest.mark.scenario
def test_handles_edge_case_rows(spark):
    docs = [
        (1, None),
        (2, ""),
        (None, "<|endoftext|> 😀\0"),
        (3, prose(1, 200_000)),
        (4, "twice"),
        (4, "twice"),
    ]
    encoded_df = encode_texts(
        with_conflicting_columns(documents(spark, docs), "token_ids", "ids"), RANK_FILE
    )
    actual = rows(decode_tokens(encoded_df, str(RANKS_PATH)))
    assert len(actual) == len(docs)
    for row in actual:
        assert row["token_ids"] == library().encode_ordinary(row["text"] or "")
        assert (row["decoded"], row["ids"]) == ((row["text"] or "").encode(), "extra")


@pytest.mark.scenario
def test_decode_returns_raw_bytes_or_null(spark):
    token_id_lists = [
        library().encode_ordinary("😀")[:1],
        [],
        None,
        [1, None],
        [-1],
        [60_000],
    ]
    df = create_local_table(
        spark, enumerate(token_id_lists), "n int, token_ids array<int>"
    )
    actual = rows(decode_tokens(df, RANK_FILE).sort("n"))
    assert [row["decoded"] for row in actual] == [
        b"\xf0\x9f\x98",
        b"",
        None,
        None,
        None,
        None,
    ]


@pytest.mark.scenario
def test_reads_rank_file_via_spark_and_handles_empty_table(spark):
    assert read_vocabulary(spark, RANKS_PATH.as_uri()) == RANKS_PATH.read_bytes()
    assert rows(encode_texts(documents(spark, []), RANK_FILE)) == []
