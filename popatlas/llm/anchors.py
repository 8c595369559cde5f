"""Select a content-defined anchor (minimizer) for every sliding window of a text.

The anchor is the substring with the lowest hash (Roberts et al., "Reducing storage requirements for
biological sequence comparison", 2004). Identical windows have the same anchor, and adjacent ones usually do too.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WINDOWS_PER_CHUNK = 2**16

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class WindowRuns(NamedTuple):
    """Runs of windows, ``start`` to ``stop`` in text ``row``, that share an anchor ``lead`` bytes after ``start``."""

    row: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    lead: np.ndarray
    anchor: np.ndarray


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def count_anchor_positions(window: int) -> int:
    """Return the number of anchor positions per window: a power of two such that anchors span at least a third."""
    return 2 ** ((2 * window // 3).bit_length() - 1)


def iter_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, flanked: bool = False
) -> Iterator[WindowRuns]:
    """Group the windows of all texts into runs that share an anchor, processing the bytes in chunks.

    At least half of a window's remaining bytes lie on one side of its anchor. If ``flanked`` is true, runs are
    also split where that side changes, and ``anchor`` is the hash of the anchor together with that half.
    """
    n_positions = count_anchor_positions(window)
    anchor_len = window - n_positions + 1
    buffer_size = min(len(data), WINDOWS_PER_CHUNK + window)
    powers, inverses = (
        np.cumprod(np.full(buffer_size, pow(_HASH_MULTIPLIER, sign, 2**64), np.uint64))
        for sign in (1, -1)
    )
    positions = np.arange(buffer_size, dtype=np.uint64)
    position_mask = np.uint64(2**32 - 1)
    for chunk_start in range(0, len(data) - window + 1, WINDOWS_PER_CHUNK):
        chunk = data[chunk_start : chunk_start + WINDOWS_PER_CHUNK + window - 1]
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * powers[: len(chunk)], out=prefix_sums[1:])
        hashes = (prefix_sums[anchor_len:] - prefix_sums[:-anchor_len]) * inverses[
            : len(prefix_sums) - anchor_len
        ]
        minimizers = (
            hashes * np.uint64(_HASH_MULTIPLIER) & ~position_mask
            | positions[: len(hashes)]
        )
        for step in range(n_positions.bit_length() - 1):
            minimizers = np.minimum(minimizers[: -(2**step)], minimizers[2**step :])

        is_run_start = np.concatenate([[True], minimizers[1:] != minimizers[:-1]])
        if flanked:
            uses_left_flank = (minimizers & position_mask) >= positions[
                : len(minimizers)
            ] + np.uint64(n_positions // 2)
            is_run_start[1:] |= uses_left_flank[1:] != uses_left_flank[:-1]
        is_run_start[
            offsets[
                slice(
                    *np.searchsorted(
                        offsets, [chunk_start, chunk_start + len(minimizers)]
                    )
                )
            ]
            - chunk_start
        ] = True
        start = np.flatnonzero(is_run_start)
        row = np.searchsorted(offsets, chunk_start + start, "right") - 1
        stop = np.minimum(
            np.append(start[1:], len(minimizers)),
            offsets[row + 1] - window + 1 - chunk_start,
        )
        row, start, stop = (values[start < stop] for values in (row, start, stop))
        anchor_pos = (minimizers[start] & position_mask).astype(np.int64)
        shift = chunk_start - offsets[row]
        anchor = hashes[anchor_pos]
        if flanked:
            span_start = anchor_pos - uses_left_flank[start] * (n_positions // 2)
            anchor = (
                prefix_sums[span_start + anchor_len + n_positions // 2]
                - prefix_sums[span_start]
            ) * inverses[span_start] + uses_left_flank[start] * anchor
        yield WindowRuns(
            row, start + shift, stop + shift, anchor_pos - start, anchor.view(np.int64)
        )
