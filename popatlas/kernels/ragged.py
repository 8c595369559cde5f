"""Helpers for processing nested Arrow lists as flat NumPy arrays. Points are complex numbers, x + iy."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Small enough for the arrays of one batch to fit in the CPU cache.
MAX_BATCH_PAIRS = 50_000


def expand_ranges(start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand all ranges ``start[i]:stop[i]`` into parallel arrays of (i, value)."""
    counts = np.maximum(stop - start, 0)
    range_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        range_idx,
        np.arange(len(range_idx)) + (start - np.cumsum(counts) + counts)[range_idx],
    )


def batch_slices(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Split a sequence into contiguous slices whose total cost exceeds the budget by at most one item."""
    starts = np.flatnonzero(np.diff((np.cumsum(costs) - costs) // budget, prepend=-1))
    return map(slice, starts, [*starts[1:], len(costs)])


def expand_ranges_batched(
    start: np.ndarray, stop: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the output of ``expand_ranges`` in batches to bound memory use."""
    for batch in batch_slices(np.maximum(stop - start, 0), MAX_BATCH_PAIRS):
        range_idx, values = expand_ranges(start[batch], stop[batch])
        yield range_idx + batch.start, values


def argsort_by_group(group: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Argsort by a small integer group key, then by value. Two plain sorts are much faster than ``np.lexsort``."""
    value_order = np.argsort(value)
    n_bits = len(value).bit_length()
    return value_order[
        np.sort(group[value_order] << n_bits | np.arange(len(value))) & (2**n_bits - 1)
    ]


def dense_ranks(group: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each (group, value) pair."""
    order = argsort_by_group(group, value)
    ranks = np.zeros(len(order), np.int64)
    ranks[order[1:]] = np.cumsum(
        (np.diff(value[order]) != 0) | (np.diff(group[order]) != 0)
    )
    return ranks


def cross_product(u: np.ndarray, v: np.ndarray) -> np.ndarray:
    return u.real * v.imag - u.imag * v.real


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)


def list_parent_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(lists)), list_lengths(lists))


def build_list_array(lengths: np.ndarray, values) -> pa.ListArray:
    """Build a list array from flat values and the length of each list."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def points_to_complex(points: pa.StructArray) -> np.ndarray:
    """Convert Arrow points to complex numbers; the inverse of ``complex_to_points``."""
    return points.field("x").to_numpy() + 1j * points.field("y").to_numpy()


def complex_to_points(points: np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [points.real.copy(), points.imag.copy()], ["x", "y"]
    )


def take_with_columns(
    batch: pa.RecordBatch,
    row_indices: np.ndarray,
    drop_columns: list[str],
    **new_columns,
) -> pa.RecordBatch:
    """Take ``row_indices`` from a batch, dropping ``drop_columns`` and adding ``new_columns``."""
    columns = {
        name: batch[name].take(row_indices)
        for name in batch.schema.names
        if name not in drop_columns
    }
    return pa.record_batch(columns | new_columns)


class Rings(NamedTuple):
    """The rings of multiple shapes, ordered by shape and stored without their closing vertices."""

    points: np.ndarray
    sizes: np.ndarray
    shape: np.ndarray

    @classmethod
    def from_arrow(cls, shapes: pa.ListArray) -> "Rings":
        rings = shapes.flatten()
        sizes = list_lengths(rings)
        return cls(
            np.delete(points_to_complex(rings.flatten()), np.cumsum(sizes) - 1),
            sizes - 1,
            list_parent_indices(shapes),
        )

    def to_arrow(self, n_shapes: int) -> pa.ListArray:
        closed_points = np.insert(
            self.points, np.cumsum(self.sizes), self.points[self.starts()]
        )
        return build_list_array(
            np.bincount(self.shape, minlength=n_shapes),
            build_list_array(self.sizes + 1, complex_to_points(closed_points)),
        )

    def starts(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes

    def ring_of_point(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def following(self) -> np.ndarray:
        """Return each vertex's successor along its ring."""
        starts = self.starts()
        next_points = np.roll(self.points, -1)
        next_points[starts + self.sizes - 1] = self.points[starts]
        return next_points

    def boxes(self, n_shapes: int) -> np.ndarray:
        """Return the south-west and north-east bounding box corners of each shape, or zero if it has no rings."""
        corners = np.zeros((2, n_shapes), complex)
        is_first_ring = np.diff(self.shape, prepend=-1) != 0
        x = self.points.real
        y = self.points.imag
        shape_starts = self.starts()[is_first_ring]
        for corner, ufunc in zip(corners, (np.minimum, np.maximum)):
            corner[self.shape[is_first_ring]] = ufunc.reduceat(
                x, shape_starts
            ) + 1j * ufunc.reduceat(y, shape_starts)
        return corners

    def simplified_outside(self, low: np.ndarray, high: np.ndarray) -> "Rings":
        """Collapse each run of vertices beyond one side of its shape's box to its endpoints.

        Geometry inside the box is unchanged.
        """
        rings = self
        for axis in (np.real, np.imag):
            coord = axis(rings.points)
            shape_idx = np.repeat(rings.shape, rings.sizes)
            starts = rings.starts()
            side = (coord > axis(high)[shape_idx]).astype(np.int8) - (
                coord < axis(low)[shape_idx]
            )
            keep_mask = (
                (side == 0) | (side != np.roll(side, 1)) | (side != np.roll(side, -1))
            )
            keep_mask[starts] = keep_mask[starts + rings.sizes - 1] = True
            rings = Rings(
                rings.points[keep_mask],
                np.add.reduceat(keep_mask, starts, dtype=np.int64),
                rings.shape,
            )
        return rings

    def signed_areas(self) -> np.ndarray:
        ring_idx = self.ring_of_point()
        origin = self.points[self.starts()][ring_idx]
        return (
            np.bincount(
                ring_idx,
                cross_product(self.points - origin, self.following() - origin),
                len(self.sizes),
            )
            / 2
        )

    def only(self, mask: np.ndarray) -> "Rings":
        """Filter the rings by a boolean mask."""
        return Rings(
            self.points[np.repeat(mask, self.sizes)], self.sizes[mask], self.shape[mask]
        )
