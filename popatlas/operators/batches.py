"""Helpers for running NumPy kernels on the Arrow batches of a DataFrame."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    dropped_columns: Sequence[str],
    added_schema: str,
    max_bytes: int = 2**20,
) -> DataFrame:
    """Map each Arrow batch to zero or more batches, with ``dropped_columns`` removed and ``added_schema`` appended.

    Kernels need many times their input size in memory, so ``func`` receives at most ``max_bytes`` or a single row.
    """
    retained_fields = [
        field for field in df.schema if field.name not in dropped_columns
    ]

    def process_partition(batches):
        for batch in batches:
            for chunk in _split_by_bytes(batch, max_bytes):
                yield from func(chunk)

    return df.mapInArrow(
        process_partition,
        StructType([*retained_fields, *StructType.fromDDL(added_schema)]),
    )


def _split_by_bytes(batch: pa.RecordBatch, max_bytes: int) -> Iterator[pa.RecordBatch]:
    if batch.num_rows > 1 and batch.nbytes > max_bytes:
        midpoint = batch.num_rows // 2
        yield from _split_by_bytes(batch[:midpoint], max_bytes)
        yield from _split_by_bytes(batch[midpoint:], max_bytes)
    elif batch.num_rows:
        yield batch
