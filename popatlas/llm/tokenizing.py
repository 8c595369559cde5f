"""Tokenize documents with a ``tokenizers`` file and split the ids into pieces that fit a training sequence."""

import json
import os
from collections.abc import Callable, Iterator
from itertools import chain
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from popatlas.kernels.ragged import (
    expand_ranges,
    list_lengths,
    build_list_array,
    batch_slices,
)
from popatlas.llm.bpe import read_vocabulary
from popatlas.llm.columns import quoted, text_or_empty
from popatlas.runtime import repartition_if_small

BATCH_BYTES = 2**22
MAX_CACHED_WORDS = 1_000_000
WORDS_PER_BATCH = 1024

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_PROBE_TEXT = "One  two,\nthree's\t4.5 (Six)\r\n"
# Latin letters, digits and symbols that are already NFC, lowercase one-to-one, and match alike in all regex engines.
_PLAIN_WORD_PATTERN = "^[!-~¡-įı-ɏ]+$"
# The pre-tokenization pattern of tokenizers that lowercase their input and mark word ends.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    max_tokens: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode each full text, append ``end_id``, and split the ids into pieces of at most ``max_tokens``.

    Each piece has ``doc_id``, its ``start`` offset in the document, the document's length ``doc_tokens``, and
    ``token_bytes``, its ids as little-endian 32-bit integers. A null text is treated as empty and yields only
    ``end_id``. Every row is a document, including duplicates and rows with a null id. Other columns are ignored.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"file": read_vocabulary(docs.sparkSession, tokenizer_file)}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for batch in batches:
            # Workers retain their copy of a broadcast, so storing the encoder there reuses its cache across tasks.
            encoder = tokenizer_broadcast.value["encoder"] = (
                tokenizer_broadcast.value.get("encoder")
                or CachingEncoder(tokenizer_broadcast.value["file"])
            )
            for row_slice in batch_slices(
                pc.binary_length(batch["text"]).to_numpy(), BATCH_BYTES
            ):
                ids, counts = encoder.encode(batch["text"][row_slice])
                ids = np.insert(ids, np.cumsum(counts), end_id).astype(
                    "<u4", copy=False
                )
                counts = counts + 1
                doc_index, piece_index = expand_ranges(
                    np.zeros_like(counts), -(-counts // max_tokens)
                )
                start = piece_index * max_tokens
                byte_offsets = 4 * np.append(
                    (np.cumsum(counts) - counts)[doc_index] + start, len(ids)
                )
                buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
                token_bytes = pa.Array.from_buffers(
                    pa.large_binary(), len(doc_index), buffers
                ).cast(pa.binary())
                columns = {
                    "start": start,
                    "doc_tokens": counts[doc_index],
                    "token_bytes": token_bytes,
                }
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice].take(doc_index)} | columns
                )

    text_expr = f"make_valid_utf8({text_or_empty(quoted(text_column))}) AS text"
    texts = repartition_if_small(
        docs.selectExpr(f"{quoted(id_column)} AS doc_id", text_expr)
    )
    return texts.mapInArrow(
        tokenize_batches,
        f"doc_id {texts.dtypes[0][1]}, start bigint, doc_tokens bigint, token_bytes binary",
    )


class CachingEncoder:
    """A faster encoder that produces the same ids as the ``tokenizers`` library.

    If the tokenizer discards whitespace, each distinct word is encoded once. If it also applies byte-level merges
    to regex matches, plain words are pre-tokenized here and passed directly to its model, skipping offset tracking.
    """

    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        full_text_ids, per_word_ids = (
            self._whole(pa.array(texts)).flatten()
            for texts in ([_PROBE_TEXT], _PROBE_TEXT.split())
        )
        self._drops_space = full_text_ids.equals(per_word_ids)
        self._merges_matches = _merges_matches(json.loads(definition))
        self._words = _TokenCache()
        self._matches = _TokenCache()
        # Printable bytes map to themselves; the rest map, in order, to the alphabet's code points above 255.
        symbols = np.array(sorted(map(ord, ByteLevel.alphabet())))
        self._symbols = np.arange(256, dtype="<u2")
        self._symbols[~np.isin(self._symbols, symbols)] = symbols[symbols > 255]

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if self._drops_space:
            encodings = self._words.joined(
                pc.ascii_split_whitespace(texts), self._new_words
            )
        else:
            encodings = self._whole(texts)
        return encodings.flatten().to_numpy(), list_lengths(encodings)

    def _whole(self, texts: pa.StringArray) -> pa.ListArray:
        encode = self._tokenizer.encode_batch_fast
        return pa.array(
            [
                encode([text], add_special_tokens=False)[0].ids
                for text in texts.to_pylist()
            ],
            _TOKEN_IDS_TYPE,
        )

    def _new_words(self, words: pa.StringArray) -> pa.ListArray:
        is_plain = (
            pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(False)
            & self._merges_matches
        )
        lowercased = pc.utf8_lower(words)
        for token in self._tokenizer.get_added_tokens_decoder().values():
            is_plain &= ~pc.match_substring(lowercased, token.content.lower()).to_numpy(
                False
            )
        is_single_match = is_plain & pc.utf8_is_alpha(lowercased).to_numpy(False)
        single_matches = build_list_array(
            np.ones(is_single_match.sum(), int), lowercased.filter(is_single_match)
        )
        matches = pa.concat_arrays(
            [
                *map(
                    _pretokenize,
                    _iter_batches(lowercased.filter(is_plain & ~is_single_match)),
                ),
                single_matches,
            ]
        )
        ids = pa.concat_arrays(
            [
                self._whole(words.filter(~is_plain)),
                self._matches.joined(matches, self._merged),
            ]
        )
        return ids.take(
            np.argsort(np.lexsort((is_single_match, is_plain)), kind="stable")
        )

    def _merged(self, matches: pa.StringArray) -> pa.ListArray:
        encoded_batches = [pa.array([], _TOKEN_IDS_TYPE)]
        for batch in _iter_batches(matches.cast(pa.binary())):
            joined_bytes = np.frombuffer(
                pc.binary_join(build_list_array([len(batch)], batch), b" ")[0].as_py(),
                np.uint8,
            )
            byte_level_strings = (
                self._symbols[joined_bytes]
                .tobytes()
                .decode("utf-16-le")
                .split(chr(self._symbols[ord(" ")]))
            )
            tokens = list(map(self._tokenizer.model.tokenize, byte_level_strings))
            ids = np.fromiter(
                map(attrgetter("id"), chain.from_iterable(tokens)), np.uint32
            )
            encoded_batches.append(
                build_list_array(np.fromiter(map(len, tokens), int), ids)
            )
        return pa.concat_arrays(encoded_batches)


class _TokenCache:
    """A bounded cache from strings to token ids."""

    def __init__(self):
        self._strings = pa.array([], pa.string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def joined(self, string_lists: pa.ListArray, encode: Callable) -> pa.ListArray:
        """Return the concatenated token ids for each list of strings, calling ``encode`` on cache misses."""
        dict_array = string_lists.flatten().dictionary_encode()
        ids = self._look_up(dict_array.dictionary, encode).take(dict_array.indices)
        return build_list_array(
            np.diff(
                ids.offsets.to_numpy()[np.cumsum(list_lengths(string_lists))], prepend=0
            ),
            ids.flatten(),
        )

    def _look_up(
        self, distinct_strings: pa.StringArray, encode: Callable
    ) -> pa.ListArray:
        if len(self._strings) > MAX_CACHED_WORDS:
            self._strings, self._ids = (
                self._strings[: MAX_CACHED_WORDS // 2],
                self._ids[: MAX_CACHED_WORDS // 2],
            )
        cache_index = np.full(len(distinct_strings) + 1, -1)
        cache_index[
            pc.index_in(self._strings, distinct_strings)
            .fill_null(len(distinct_strings))
            .to_numpy()
        ] = np.arange(len(self._strings))
        missing = np.flatnonzero(cache_index[:-1] < 0)
        cache_index[missing] = len(self._strings) + np.arange(len(missing))
        new_strings = distinct_strings.take(missing)
        self._strings, self._ids = pa.concat_arrays(
            [self._strings, new_strings]
        ), pa.concat_arrays([self._ids, encode(new_strings)])
        return self._ids.take(cache_index[:-1])


def _iter_batches(strings: pa.Array) -> Iterator[pa.Array]:
    return (
        strings[start : start + WORDS_PER_BATCH]
        for start in range(0, len(strings), WORDS_PER_BATCH)
    )


def _pretokenize(words: pa.StringArray) -> pa.ListArray:
    matches = regex.findall(
        f"{_WORD_PATTERN}| ",
        pc.binary_join(build_list_array([len(words)], words), " ")[0].as_py(),
    )
    return pc.split_pattern(pa.array("\0".join(matches).split("\0 \0")), "\0")


def _merges_matches(definition: dict) -> bool:
    """Return whether a tokenizer only normalises (NFC, whitespace, case) and merges the bytes of ``_WORD_PATTERN`` matches."""
    match definition:
        case {
            "normalizer": {
                "normalizers": [
                    {"type": "NFC"},
                    {"pattern": {"Regex": r"\s+"}, "content": " "},
                    {"type": "Lowercase"},
                ]
            },
            "pre_tokenizer": {
                "pretokenizers": [
                    {
                        "type": "Split",
                        "pattern": {"Regex": pattern},
                        "behavior": "Removed",
                        "invert": True,
                    },
                    {
                        "type": "ByteLevel",
                        "add_prefix_space": False,
                        "use_regex": False,
                    },
                ]
            },
        }:
            return pattern == _WORD_PATTERN
    return False
