"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

import base64
import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from popatlas.llm.columns import (
    text_as_bytes,
    map_values,
    quoted,
    unwrap_columns,
    expand_struct,
    wrap_columns,
)
from popatlas.runtime import repartition_if_small

# The pre-tokenization pattern that the rank files were built with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

CHUNK_CHARS = 2**16
MAX_VOCABULARY_BYTES = 2**26

# Matches the last character before a safe chunk boundary, which no SPLIT_PATTERN match or lookahead crosses.
_CHUNK_BOUNDARY_RE = re.compile(
    r"\S(?=[ \t\r\n])|[A-Za-z0-9ぁ-ゖァ-ヺ一-龥](?=[!-/:-@、。！，？])"
)


def read_vocabulary(spark: SparkSession, file: str) -> bytes:
    """Read a tokenizer file from a local path, a URI that Spark can read, or a file name in TOKENIZER_DIR."""
    if "://" in file:
        row = (
            spark.read.format("binaryFile")
            .load(file)
            .filter(f"length <= {MAX_VOCABULARY_BYTES}")
            .first()
        )
        content = row and bytes(row["content"])
    else:
        path = (
            Path(file)
            if os.path.dirname(file)
            else Path(os.environ["TOKENIZER_DIR"], file)
        )
        content = path.stat().st_size <= MAX_VOCABULARY_BYTES and path.read_bytes()
    if not content:
        raise ValueError(f"{file} must hold between 1 and {MAX_VOCABULARY_BYTES} bytes")
    return content


class BpeCodec:
    """BPE encoder and decoder backed by a tiktoken rank file. Special tokens are treated as ordinary text."""

    def __init__(self, rank_file: bytes, chunk_chars: int = CHUNK_CHARS):
        fields = rank_file.split()
        ranks = dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        self._stretch_chars = chunk_chars
        self._splitting, self._whole = (
            tiktoken.Encoding(
                "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
            )
            for pattern in (SPLIT_PATTERN, r"(?s).+")
        )

    def encode(self, text: bytes) -> np.ndarray:
        return np.concatenate(
            [np.zeros(0, "<u4"), *self._encode_stretches(text.decode(errors="replace"))]
        )

    def decode(self, ids: np.ndarray) -> bytes | None:
        """Return the raw bytes, which may not be valid UTF-8, or None if any id is out of vocabulary."""
        if len(ids) and not 0 <= ids.min() <= ids.max() <= self._whole.max_token_value:
            return None
        chunks = (
            ids[start : start + CHUNK_CHARS].tolist()
            for start in range(0, len(ids), CHUNK_CHARS)
        )
        return b"".join(map(self._whole.decode_bytes, chunks))

    def _encode_stretches(self, text: str) -> Iterator[np.ndarray]:
        start = 0
        while start < len(text):
            boundary = _CHUNK_BOUNDARY_RE.search(text, start + self._stretch_chars)
            chunk = text[start : boundary.end() if boundary else None]
            start += len(chunk)
            if len(chunk) <= 2 * self._stretch_chars:
                yield self._splitting.encode_to_numpy(chunk, disallowed_special=())
            else:
                # tiktoken's built-in splitter overflows its stack on very long runs of whitespace.
                for match in regex.finditer(SPLIT_PATTERN, chunk):
                    yield self._whole.encode_to_numpy(match[0], disallowed_special=())


def encode_texts(
    docs: DataFrame, rank_file: str, text_column: str = "text"
) -> DataFrame:
    """Tokenize each row's full text independently, adding or replacing ``token_ids``. Null is treated as empty.

    Long texts are encoded in chunks aligned to split pattern boundaries, so chunking does not change the ids.
    """

    def encode_batch(codec: BpeCodec, texts: pa.Array) -> pa.Array:
        return pa.array(
            [codec.encode(text).view("<i4") for text in texts.to_pylist()],
            pa.list_(pa.int32()),
        )

    ids_col = map_values(
        "text", _make_codec_factory(docs, rank_file, encode_batch), "array<int>"
    )
    return unwrap_columns(
        _wrap_texts(docs, text_column).withColumn("token_ids", ids_col), "token_ids"
    )


def decode_tokens(
    df: DataFrame, rank_file: str, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids to raw bytes, adding or replacing ``decoded``. A truncated list may end mid-character.

    The result is null if the list is null or contains a null or unknown id.
    """

    def decode_batch(codec: BpeCodec, id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [codec.decode(ids.values.fill_null(-1).to_numpy()) for ids in id_lists],
            pa.binary(),
        )

    wrapped_df = wrap_columns(
        df, f"coalesce(CAST({quoted(ids_column)} AS ARRAY<BIGINT>), array(NULL)) AS ids"
    )
    decoded_col = map_values(
        "ids", _make_codec_factory(df, rank_file, decode_batch), "binary"
    )
    return unwrap_columns(wrapped_df.withColumn("decoded", decoded_col), "decoded")


def round_trip_texts(
    docs: DataFrame, rank_file: str, text_column: str = "text"
) -> DataFrame:
    """Encode and decode in one pass to verify that an export is lossless. Edge cases match ``encode_texts``.

    Adds or replaces ``token_bytes`` (the ids as little-endian 32-bit integers) and ``decoded``.
    """

    def round_trip_batch(codec: BpeCodec, texts: pa.Array) -> pa.Array:
        id_lists = [codec.encode(text) for text in texts.to_pylist()]
        fields = [
            pa.array(map(convert, id_lists), pa.binary())
            for convert in (np.ndarray.tobytes, codec.decode)
        ]
        return pa.StructArray.from_arrays(fields, ["token_bytes", "decoded"])

    result_col = map_values(
        "text",
        _make_codec_factory(docs, rank_file, round_trip_batch),
        "token_bytes binary, decoded binary",
    )
    return unwrap_columns(
        expand_struct(_wrap_texts(docs, text_column), result_col),
        "token_bytes",
        "decoded",
    )


def _wrap_texts(docs: DataFrame, text_column: str) -> DataFrame:
    return wrap_columns(
        repartition_if_small(docs), f"{text_as_bytes(quoted(text_column))} AS text"
    )


def _make_codec_factory(
    df: DataFrame, rank_file: str, batch_fn: Callable[[BpeCodec, pa.Array], pa.Array]
) -> Callable:
    broadcast_ranks = df.sparkSession.sparkContext.broadcast(
        read_vocabulary(df.sparkSession, rank_file)
    )

    def make_transform():
        codec = BpeCodec(broadcast_ranks.value)
        return lambda values: batch_fn(codec, values)

    return make_transform
