"""Exact substring deduplication using a suffix array that is partitioned into buckets and sorted per bucket.

A *window* is the first ``min_length`` bytes of a suffix. Equal windows have the same anchor, so the suffix
array can be partitioned into one bucket per anchor:

1. Shuffle only the hash of each anchor together with its longer flank. A suffix with a unique hash is kept.
   Anchors alone are not selective enough: they are as short as common phrases, which repeat more as a corpus grows.
2. Shuffle the remaining candidates to their buckets as *pieces*, runs of overlapping windows.
3. Split each oversized bucket using more of the bytes around the anchor, until it is small or holds one string.
4. Sort each bucket with a deep-shallow suffix sort. Among equal windows, the earliest is the first occurrence.
5. Remove the candidate windows that are not first occurrences from their documents.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from popatlas.functions.sql import let
from popatlas.kernels.ragged import expand_ranges, build_list_array
from popatlas.llm.anchors import (
    WindowRuns,
    count_anchor_positions,
    iter_anchored_runs,
    flatten_bytes,
)
from popatlas.llm.columns import (
    text_as_bytes,
    document_key,
    quoted,
    unwrap_columns,
    wrap_columns,
)
from popatlas.llm.scratch import materialise, materialise_and_clean_up
from popatlas.llm.suffix_sort import WORD_BYTES, deep_shallow_ranks
from popatlas.operators.batches import map_batches
from popatlas.operators.grouping import aggregate, union_by_name
from popatlas.runtime import repartition_if_small

PIECES_PER_BUCKET = 4096
PIECES_PER_SHARD = 8192
ANCHORS_PER_SHARD = 400_000
RUNS_PER_BATCH = 300_000

_DOC_KEY = ["doc", "tie"]
_SHARD_PAYLOAD_SCHEMA = "shard bigint, entries binary"
_CANDIDATE_DTYPE = np.dtype([("doc", "<i8"), ("tie", "<i8"), ("run", "<i8")])
_ANCHOR_ENTRY_DTYPE = np.dtype(
    [("doc", "<i8"), ("tie", "<i8"), ("seen", "?"), ("run", "<i8"), ("anchor", "<i8")]
)


def remove_duplicate_substrings(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_length: int = 100,
    bucket_pieces: int = PIECES_PER_BUCKET,
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that also starts earlier in the corpus.

    Earlier means in a document with a lower integer id, or at a lower offset in the same document. The result is
    exact because hashes are only used for partitioning. Adds these columns, replacing any of the same name:

    - ``removed_spans``: the maximal removed ranges, as ``start`` and ``stop`` byte offsets into the UTF-8 text
    - ``kept_bytes``: the remaining bytes
    - ``kept_text``: the remaining text, without the partial characters left at span boundaries

    Null text is treated as empty, and null ids sort last. Rows with the same id and text count as one document
    and all get the same result. Different texts with the same id are ordered by their hash.
    """
    if min_length < WORD_BYTES:
        raise ValueError(f"min_length must be at least {WORD_BYTES}")
    key_exprs = document_key(id_column, text_column)
    texts = docs.selectExpr(*key_exprs, f"{text_as_bytes(quoted(text_column))} AS text")
    spans = materialise_and_clean_up(
        docs.sparkSession,
        partial(_find_duplicate_spans, texts, min_length, bucket_pieces),
    )
    with_spans = (
        wrap_columns(docs, *key_exprs)
        .join(spans, _DOC_KEY, "left")
        .selectExpr("given", "coalesce(spans, array()) AS spans")
    )
    bytes_expr = text_as_bytes(f"given.{quoted(text_column)}")
    return unwrap_columns(
        with_spans,
        "spans AS removed_spans",
        f"CAST({let('bytes', bytes_expr, _remove_spans(whole_characters=False))} AS BINARY) AS kept_bytes",
        f"{let('bytes', bytes_expr, _remove_spans(whole_characters=True))} AS kept_text",
    )


def _find_duplicate_spans(
    texts: DataFrame, window: int, bucket_pieces: int
) -> DataFrame:
    candidates = materialise(_find_candidate_windows(texts, window))
    segment_expr = f"struct(run.start AS start, substring(text, run.start + 1, run.stop - run.start + {window - 1}) AS text)"
    segments = texts.join(candidates, _DOC_KEY).selectExpr(
        *_DOC_KEY, f"inline(transform(runs, run -> {segment_expr}))"
    )
    split_batch = partial(_split_into_pieces, window=window)
    pieces = map_batches(
        segments,
        split_batch,
        ["start", "text"],
        "start bigint, lead bigint, text binary",
        max_bytes=2**22,
    )
    pieces, n_pieces = _assign_bounded_buckets(pieces, window, bucket_pieces)
    shards = pieces.selectExpr(
        "*", f"pmod(bucket, {n_pieces // PIECES_PER_SHARD + 1}) AS shard"
    ).groupBy("shard")
    first_occurrences = shards.applyInArrow(
        lambda shard: _find_first_occurrences(shard, window),
        "doc bigint, tie bigint, start bigint, stop bigint",
    )

    # Within a candidate run, duplicates are the gaps between first occurrences, so swap their start and stop.
    boundaries = candidates.selectExpr(*_DOC_KEY, "inline(runs)").union(
        first_occurrences.select(*_DOC_KEY, "stop", "start")
    )
    ranges_expr = (
        "arrays_zip(sort_array(collect_list(start)), sort_array(collect_list(stop)))"
    )
    duplicate_runs_expr = f"filter(CAST({ranges_expr} AS ARRAY<STRUCT<start BIGINT, stop BIGINT>>), run -> run.start < run.stop)"
    spans_expr = _merge_ranges(
        "runs.start", f"transform(runs.stop, stop -> stop + {window - 1})"
    )
    return aggregate(boundaries, _DOC_KEY, f"{duplicate_runs_expr} AS runs").selectExpr(
        *_DOC_KEY, f"{spans_expr} AS spans"
    )


def _find_candidate_windows(texts: DataFrame, window: int) -> DataFrame:
    """Return, per document, the ``runs`` of windows whose flanked anchor occurs more than once in the corpus."""
    n_bytes = texts.selectExpr("sum(length(text))").first()[0] or 0
    n_shards = 3 * n_bytes // count_anchor_positions(window) // ANCHORS_PER_SHARD + 1
    # A task's output depends on its row order, so sort within partitions to keep retries deterministic.
    texts = repartition_if_small(texts).sortWithinPartitions(_DOC_KEY)
    emit_anchors = partial(_emit_anchors, window=window, n_shards=n_shards)
    payloads = map_batches(
        texts, emit_anchors, texts.columns, _SHARD_PAYLOAD_SCHEMA, max_bytes=2**26
    )
    candidate_payloads = payloads.groupBy("shard").applyInArrow(
        lambda shard: _find_shared_anchors(shard, n_shards // 2 + 1),
        _SHARD_PAYLOAD_SCHEMA,
    )
    runs_schema = "doc bigint, tie bigint, runs array<struct<start:bigint,stop:bigint>>"
    return candidate_payloads.groupBy("shard").applyInArrow(
        _merge_runs_by_document, runs_schema
    )


def _assign_bounded_buckets(
    pieces: DataFrame, window: int, bucket_pieces: int
) -> tuple[DataFrame, int]:
    """Assign each piece to a ``bucket`` of at most ``bucket_pieces``; also return an upper bound on the piece count.

    Windows whose anchors fall in the same range of ``n_positions`` offsets share a longer core substring, which is
    hashed into the bucket key. With a single position the core is the whole window, and its duplicates have already
    been reduced to the earliest occurrence.
    """
    n_positions = count_anchor_positions(window)
    bounded_pieces = []
    n_pieces = 0
    while True:
        core_expr = (
            f"substring(text, lead % {n_positions} + 1, {window - n_positions + 1})"
        )
        pieces = materialise(
            pieces.selectExpr(
                "*", f"xxhash64(lead DIV {n_positions}, {core_expr}) AS bucket"
            )
        )
        n_pieces += pieces.count()
        bucket_sizes = pieces.groupBy("bucket").count()
        if (
            n_positions == 1
            or (
                oversized_buckets := materialise(
                    bucket_sizes.filter(f"count > {bucket_pieces}").select("bucket")
                )
            ).isEmpty()
        ):
            return union_by_name([*bounded_pieces, pieces]), n_pieces
        bounded_pieces.append(pieces.join(oversized_buckets, "bucket", "left_anti"))
        n_positions = max(1, n_positions // 8)
        split_pieces = _split_by_anchor_position(
            pieces.join(oversized_buckets, "bucket", "left_semi"), window, n_positions
        )
        deduplicated = aggregate(
            split_pieces, ["text", "lead"], "min(struct(doc, tie, start)) AS origin"
        )
        pieces = deduplicated.select("origin.*", "lead", "text")


def _split_by_anchor_position(
    pieces: DataFrame, window: int, n_positions: int
) -> DataFrame:
    """Split pieces wherever the anchor's offset in the window crosses a multiple of ``n_positions``."""
    return (
        pieces.selectExpr("*", f"lead - length(text) + {window} AS last_lead")
        .selectExpr(
            "*",
            f"explode(sequence(last_lead - last_lead % {n_positions}, lead, {n_positions})) AS floor",
        )
        .selectExpr(
            "*",
            f"least(lead, floor + {n_positions - 1}) AS high",
            "greatest(last_lead, floor) AS low",
        )
        .selectExpr(
            *_DOC_KEY,
            "start + lead - high AS start",
            "high AS lead",
            f"substring(text, lead - high + 1, high - low + {window}) AS text",
        )
    )


def _merge_ranges(starts: str, stops: str) -> str:
    """Build a SQL expression that merges overlapping or adjacent ranges, given sorted arrays of starts and stops."""
    merged_starts = "filter(starts, (edge, i) -> i = 0 OR edge > stops[i - 1])"
    merged_stops = (
        "filter(stops, (edge, i) -> i = size(stops) - 1 OR edge < starts[i + 1])"
    )
    ranges_expr = f"zip_with({merged_starts}, {merged_stops}, (low, high) -> struct(low AS start, high AS stop))"
    return let("starts", starts, let("stops", stops, ranges_expr))


def _remove_spans(whole_characters: bool) -> str:
    """Build a SQL expression that removes ``spans`` from ``bytes`` and returns the remainder as a string."""

    def align_to_char_boundary(offset_expr: str, step: int) -> str:
        if not whole_characters:
            return offset_expr
        is_continuation_byte = "substring(bytes, place + 1, 1) BETWEEN X'80' AND X'BF'"
        return f"aggregate(array(1, 2, 3), {offset_expr}, (place, turn) -> if({is_continuation_byte}, place + {step}, place))"

    gap_start = align_to_char_boundary("coalesce(get(spans, i - 1).stop, 0)", 1)
    gap_stop = align_to_char_boundary(
        "coalesce(get(spans, i).start, length(bytes))", -1
    )
    gap_text = (
        f"CAST(substring(bytes, {gap_start} + 1, {gap_stop} - {gap_start}) AS STRING)"
    )
    return f"array_join(transform(sequence(0, size(spans)), i -> {gap_text}), '')"


def _emit_anchors(
    texts: pa.RecordBatch, window: int, n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Emit each run encoded as ``start << 32 | stop``, with ``seen`` set if its anchor repeats within the batch.

    One run per batch is enough to report an anchor to other tasks. The remaining runs are merged and given
    synthetic keys to avoid skew, so even the most frequent anchor sends its shard only one entry per batch. A
    batch's entries for each shard are packed into one row, so Spark does not sort a row for every few corpus bytes.
    """
    for runs in _batch_runs(
        iter_anchored_runs(*flatten_bytes(texts["text"]), window, flanked=True)
    ):
        anchor_ids = pa.array(runs.anchor).dictionary_encode().indices.to_numpy()
        is_first = np.diff(np.maximum.accumulate(anchor_ids), prepend=-1) > 0
        group_starts = np.flatnonzero(
            is_first | np.roll(is_first, 1) | (np.diff(runs.row, prepend=-1) != 0)
        )
        run = (
            runs.start[group_starts] << 32
            | runs.stop[np.append(group_starts[1:], len(anchor_ids)) - 1]
        )
        doc, tie = (texts[name].to_numpy()[runs.row[group_starts]] for name in _DOC_KEY)
        anchor = np.where(
            is_first[group_starts],
            runs.anchor[group_starts],
            (doc ^ tie ^ run) + group_starts,
        )
        is_repeated = np.bincount(anchor_ids)[anchor_ids[group_starts]] > 1
        yield _pack_shard_payloads(
            (anchor >> 24) % n_shards,
            (doc, tie, is_repeated, run, anchor),
            _ANCHOR_ENTRY_DTYPE,
        )


def _find_shared_anchors(shard: pa.Table, n_shards: int) -> pa.Table:
    """Select the runs whose anchor repeats within or across batches, and reshard them by document."""
    entries = _unpack_shard_payloads(shard, _ANCHOR_ENTRY_DTYPE)
    anchor_ids = (
        pa.array(entries["anchor"].copy()).dictionary_encode().indices.to_numpy()
    )
    shared_indices = np.flatnonzero(
        entries["seen"] | (np.bincount(anchor_ids)[anchor_ids] > 1)
    )
    doc, tie, run = (entries[name][shared_indices] for name in _CANDIDATE_DTYPE.names)
    return pa.table(
        _pack_shard_payloads((doc ^ tie) % n_shards, (doc, tie, run), _CANDIDATE_DTYPE)
    )


def _merge_runs_by_document(shard: pa.Table) -> pa.Table:
    """Sort and merge each document's runs, which can overlap if the input has duplicate rows."""
    entries = _unpack_shard_payloads(shard, _CANDIDATE_DTYPE)
    order = np.lexsort([entries[name] for name in reversed(_CANDIDATE_DTYPE.names)])
    doc, tie, run = (entries[name][order] for name in _CANDIDATE_DTYPE.names)
    start, stop = np.divmod(run, 2**32)
    is_doc_start = np.append(True, (doc[1:] != doc[:-1]) | (tie[1:] != tie[:-1]))
    stop = np.maximum.accumulate(np.cumsum(is_doc_start) << 32 | stop) % 2**32
    is_run_start = is_doc_start | (start > np.roll(stop, 1))
    runs = pa.StructArray.from_arrays(
        [start[is_run_start], stop[np.roll(is_run_start, -1)]], ["start", "stop"]
    )
    run_counts = np.diff(np.flatnonzero(is_doc_start[is_run_start]), append=len(runs))
    return pa.table(
        {
            "doc": doc[is_doc_start],
            "tie": tie[is_doc_start],
            "runs": build_list_array(run_counts, runs),
        }
    )


def _pack_shard_payloads(
    shard: np.ndarray, columns: Sequence[np.ndarray], dtype: np.dtype
) -> pa.RecordBatch:
    """Pack the entries for each shard into one row."""
    order = np.argsort(
        shard.astype(np.min_scalar_type(shard.max(initial=0))), kind="stable"
    )
    entries = np.empty(len(order), dtype)
    for name, column in zip(dtype.names, columns):
        entries[name] = column[order]
    shard_starts = np.flatnonzero(np.diff(shard[order], prepend=-1))
    offsets = (np.append(shard_starts, len(order)) * dtype.itemsize).astype(np.int32)
    payloads = pa.Array.from_buffers(
        pa.binary(),
        len(shard_starts),
        [None, *map(pa.py_buffer, (offsets, entries.view("u1")))],
    )
    return pa.record_batch({"shard": shard[order[shard_starts]], "entries": payloads})


def _unpack_shard_payloads(payloads: pa.Table, dtype: np.dtype) -> np.ndarray:
    return flatten_bytes(payloads["entries"].combine_chunks())[0].view(dtype)


def _batch_runs(chunks: Iterator[WindowRuns]) -> Iterator[WindowRuns]:
    buffer, n_runs = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        if (n_runs := n_runs + len(chunk.row)) >= RUNS_PER_BATCH:
            yield WindowRuns(*map(np.concatenate, zip(*buffer)))
            buffer, n_runs = [], 0
    if n_runs:
        yield WindowRuns(*map(np.concatenate, zip(*buffer)))


def _split_into_pieces(
    stretches: pa.RecordBatch, window: int
) -> Iterator[pa.RecordBatch]:
    """Split segments of candidate windows into pieces, and deduplicate the pieces within each batch.

    Among identical pieces, only the earliest can contain first occurrences.
    """
    stretches = stretches.sort_by(
        [(name, "ascending") for name in (*_DOC_KEY, "start")]
    )
    content, offsets = flatten_bytes(stretches["text"])
    doc, tie, segment_starts = (
        stretches[name].to_numpy() for name in (*_DOC_KEY, "start")
    )
    text_bytes = content.tobytes()
    for runs in _batch_runs(iter_anchored_runs(content, offsets, window)):
        byte_starts, byte_stops = (
            offsets[runs.row] + runs.start,
            offsets[runs.row] + runs.stop + window - 1,
        )
        pieces = pa.array(
            [
                text_bytes[start:stop]
                for start, stop in zip(byte_starts.tolist(), byte_stops.tolist())
            ],
            pa.binary(),
        )
        columns = (
            doc[runs.row],
            tie[runs.row],
            segment_starts[runs.row] + runs.start,
            runs.lead,
            pieces,
        )
        yield pa.record_batch(list(columns), [*_DOC_KEY, "start", "lead", "text"]).take(
            _first_unique_indices(pieces)
        )


def _first_unique_indices(texts: pa.Array) -> np.ndarray:
    return np.unique(texts.dictionary_encode().indices.to_numpy(), return_index=True)[1]


def _find_first_occurrences(shard: pa.Table, window: int) -> pa.Table:
    """Sort the suffixes in a shard of complete buckets, and return the runs of windows that are first occurrences."""
    pieces = shard.sort_by(
        [(name, "ascending") for name in ("bucket", *_DOC_KEY, "start")]
    ).combine_chunks()
    pieces = pieces.take(_first_unique_indices(pieces["text"].chunk(0)))
    content, offsets = flatten_bytes(pieces["text"].chunk(0))
    doc, tie, start, lead = (
        pieces[name].to_numpy() for name in (*_DOC_KEY, "start", "lead")
    )
    bucket_ids = np.unique(pieces["bucket"].to_numpy(), return_inverse=True)[1]

    piece_indices, window_offsets = expand_ranges(
        np.zeros_like(lead), np.diff(offsets) - window + 1
    )
    group_keys = (bucket_ids * window - lead)[piece_indices] + window_offsets
    order = np.argsort(group_keys, kind="stable")
    group_sizes = np.diff(
        np.flatnonzero(np.diff(group_keys[order])), prepend=-1, append=len(order) - 1
    )
    ranks = deep_shallow_ranks(
        content, (offsets[piece_indices] + window_offsets)[order], group_sizes, window
    )
    earliest_by_rank = np.full(len(order), len(order))
    np.minimum.at(earliest_by_rank, ranks, order)
    is_first = np.zeros(len(order), bool)
    is_first[earliest_by_rank[ranks]] = True

    continues_run = is_first & np.roll(is_first, 1) & (window_offsets > 0)
    run_starts = np.flatnonzero(is_first & ~continues_run)
    run_ends = np.flatnonzero(is_first & ~np.roll(continues_run, -1))
    run_pieces = piece_indices[run_starts]
    columns = (
        doc[run_pieces],
        tie[run_pieces],
        start[run_pieces] + window_offsets[run_starts],
        start[run_pieces] + window_offsets[run_ends] + 1,
    )
    return pa.table(list(columns), [*_DOC_KEY, "start", "stop"])
