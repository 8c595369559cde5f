"""Read OpenStreetMap PBF extracts. PBF blocks are independent, so tasks read and decode them in parallel."""

import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from popatlas.kernels.pbf import (
    DECODE_ERRORS,
    MAX_HEADER_BYTES,
    decode_block,
    read_header,
)
from popatlas.operators.batches import map_batches
from popatlas.runtime import repartition_if_small, stage, get_task_count
from popatlas.schemas import ELEMENT_TABLES, MEMBERS_TYPE, TABLE_SCHEMAS
from popatlas.sources.files import open_task_file_system
from popatlas.sources.tables import has_table, read_table

RANGE_BYTES = 256 * 2**20
SEARCH_BYTES = 2**20

_PROVENANCE_COLUMNS = ["file_name", "block_no", "start", "n_bytes"]
_BLOCK_FIELDS = "file_name string, block_no int, start bigint, n_bytes bigint"
_DECODED_SCHEMA = f"element_type string, {TABLE_SCHEMAS['osm_nodes']}, refs array<bigint>, members {MEMBERS_TYPE}, {_BLOCK_FIELDS}, reason string"
# Matches the first field of a block header, which follows the 4-byte length prefix.
_BLOCK_TYPE_PATTERN = re.compile(b"\n\x07OSMData|\n\x09OSMHeader")


def read_blocks(
    spark: SparkSession, source: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read ``file_name``, ``block_no``, ``n_bytes`` and ``payload`` from ``pbf_blocks``, falling back to PBF files.

    ``source`` is a directory or a single ``.osm.pbf`` file. Files are divided into splits of ``range_bytes``, which
    tasks scan for blocks and their ``start`` offsets. The bytes between a corrupt header and the next valid one are
    returned as a block with an empty payload.
    """
    if not source.endswith(".pbf") and has_table(spark, source, "pbf_blocks"):
        extent_exprs = "bigint(NULL) AS start", "bigint(length(payload)) AS n_bytes"
        return repartition_if_small(
            read_table(spark, source, "pbf_blocks").selectExpr(
                "file_name", "block_no", *extent_exprs, "payload"
            )
        )
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.osm.pbf")
        .load(source)
        .select("path", "length")
    )
    if files_df.isEmpty():
        raise FileNotFoundError(
            f"{source} has neither a pbf_blocks table nor .osm.pbf files"
        )
    return (
        files_df.selectExpr(
            "path", f"explode(sequence(0L, length - 1, {range_bytes}L)) AS low"
        )
        .selectExpr("*", f"low + {range_bytes} AS high")
        .repartition(get_task_count(spark), "path", "low")
        .mapInArrow(
            _locate_blocks,
            "path string, start bigint, n_bytes bigint, readable boolean",
        )
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY path ORDER BY start) - 1 AS block_no"
        )
        .repartition(get_task_count(spark), "path", "block_no")
        .sortWithinPartitions("path", "block_no")
        .mapInArrow(_fetch_blocks, f"{_BLOCK_FIELDS}, payload binary")
    )


def decode_blocks(blocks_df: DataFrame) -> dict[str, DataFrame]:
    """Decode blocks into the three element tables. Corrupt blocks yield no elements and go to ``damaged_blocks``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(_DECODED_SCHEMA))

    def to_record_batch(element_type: str | None, columns: dict) -> pa.RecordBatch:
        n_rows = max(map(len, columns.values()))
        columns["element_type"] = pa.repeat(element_type, n_rows)
        arrays = [
            columns.get(field.name, pa.nulls(n_rows, field.type))
            for field in arrow_schema
        ]
        return pa.record_batch(arrays, schema=arrow_schema)

    def try_decode_block(block: dict) -> list[pa.RecordBatch]:
        try:
            if not block["payload"]:
                raise ValueError("these bytes have no readable header")
            return [to_record_batch(*group) for group in decode_block(block["payload"])]
        except DECODE_ERRORS as error:
            return [
                to_record_batch(
                    None,
                    {name: [block[name]] for name in _PROVENANCE_COLUMNS}
                    | {"reason": [str(error)]},
                )
            ]

    def decode_batch(batch):
        return (
            group for block in batch.to_pylist() for group in try_decode_block(block)
        )

    decoded_df = stage(
        map_batches(blocks_df, decode_batch, blocks_df.columns, _DECODED_SCHEMA),
        folders=["element_type"],
    )
    tables = {
        name: decoded_df.where(f"element_type = '{element_type}'").select(
            StructType.fromDDL(TABLE_SCHEMAS[name]).names
        )
        for element_type, name in ELEMENT_TABLES.items()
    }
    return tables | {
        "damaged_blocks": decoded_df.where("reason IS NOT NULL").select(
            *_PROVENANCE_COLUMNS, "reason"
        )
    }


def _open_input_file(path: str) -> pa.NativeFile:
    file_system, fs_path = open_task_file_system(path)
    return file_system.open_input_file(fs_path)


def _read_block_size(file: pa.NativeFile, offset: int) -> int | None:
    """Return the size of the block at ``offset``, or None if there is no valid header at that offset."""
    header_size = (
        int.from_bytes(file.read_at(4, offset), "big") if offset < file.size() else 0
    )
    if not 0 < header_size <= MAX_HEADER_BYTES:
        return None
    try:
        return (
            4 + header_size + read_header(file.read_at(4 + header_size, offset)[4:])[1]
        )
    except DECODE_ERRORS:
        return None


def _find_next_header(file: pa.NativeFile, start: int) -> int:
    """Return the offset of the first valid header at or after ``start``, or the file size if there is none."""
    for chunk_start in range(start, file.size(), SEARCH_BYTES):
        for match in _BLOCK_TYPE_PATTERN.finditer(
            file.read_at(SEARCH_BYTES + 16, chunk_start), 4
        ):
            if _read_block_size(file, chunk_start + match.start() - 4):
                return chunk_start + match.start() - 4
    return file.size()


def _iter_block_extents(
    file: pa.NativeFile, split_start: int, split_end: int
) -> Iterator[tuple[int, int, bool]]:
    """Yield ``(start, n_bytes, readable)`` for each block from a split's first header up to the first header past it.

    A block's declared size is only trusted if it points to another valid header.
    """
    start = split_start and _find_next_header(file, split_start)
    stop = _find_next_header(file, split_end)
    size = _read_block_size(file, start)
    while start < stop:
        next_size = size and _read_block_size(file, start + size)
        end = (
            start + size
            if next_size
            else min(_find_next_header(file, start + 1), start + (size or file.size()))
        )
        yield start, min(end, stop) - start, size is not None
        start = end
        size = next_size or _read_block_size(file, end)


def _locate_blocks(batches):
    for split in (split for batch in batches for split in batch.to_pylist()):
        with _open_input_file(split["path"]) as file:
            extents = [
                (split["path"], *extent)
                for extent in _iter_block_extents(file, split["low"], split["high"])
            ]
        if extents:
            yield pa.record_batch(
                list(map(pa.array, zip(*extents))),
                ["path", "start", "n_bytes", "readable"],
            )


def _fetch_blocks(batches):
    extents = (extent for batch in batches for extent in batch.to_pylist())
    for path, file_extents in groupby(extents, itemgetter("path")):
        with _open_input_file(path) as file:
            for extent in file_extents:
                yield pa.record_batch(
                    {
                        "file_name": [path.rpartition("/")[2]],
                        "block_no": pa.array([extent["block_no"]], pa.int32()),
                        "start": [extent["start"]],
                        "n_bytes": [extent["n_bytes"]],
                        "payload": [
                            (
                                file.read_at(extent["n_bytes"], extent["start"])
                                if extent["readable"]
                                else b""
                            )
                        ],
                    }
                )
