"""Snapshot-based storage for job output: Parquet tables with atomic commits.

Each write goes to a new directory, ``<table>/snapshot=<id>``, and becomes visible once the empty commit marker
``_commits/<id>`` exists. A failed job therefore leaves the previous snapshots in effect, and a job can read the
table it is overwriting. Nothing is deleted; ``Store.superseded`` lists the snapshots that a retention policy
may remove. Concurrent writers to the same table are not supported.

A merge writes a *delta*: the new rows, plus tombstones in ``<table>_stale`` for keys whose older rows are obsolete.
"""

import logging
import uuid
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from popatlas.runtime import run_in_parallel, new_scratch_folder, create_local_table
from popatlas.sources.files import HadoopFileSystem

SNAPSHOT_PREFIX = "snapshot="
PARTIAL_SUFFIX = "-partial"
DELTA_SUFFIX = "-delta"
# Marks a compacted delta, which supersedes all earlier deltas.
COMPACTED_SUFFIX = f"-folded{DELTA_SUFFIX}"

_log = logging.getLogger(__name__)


class Store:
    """Reads and writes the tables in ``folder``, which defaults to a new directory in the shared scratch space."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_scratch_folder(spark)
        self._files = HadoopFileSystem(spark)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Create or overwrite a table and return a DataFrame that reads the written data."""
        return self.replace_all({name: df})[name]

    def replace_all(
        self, tables: dict[str, DataFrame], label: str = ""
    ) -> dict[str, DataFrame]:
        """Overwrite multiple tables in a single commit. See ``has_label`` for the meaning of ``label``."""
        paths = self._write(tables, self._new_snapshot(label))
        return {
            name: self.spark.read.schema(df.schema).parquet(paths[name])
            for name, df in tables.items()
        }

    def add_delta(
        self, name: str, df: DataFrame, tombstones_df: DataFrame, label: str = ""
    ) -> None:
        """Soft-delete the rows that match ``tombstones_df`` on its columns and insert ``df``, in a single commit."""
        self._write(
            {name: df, f"{name}_stale": tombstones_df},
            self._new_snapshot(label) + DELTA_SUFFIX,
        )

    def compact(
        self,
        name: str,
        schema: str,
        keys: Sequence[str],
        max_deltas: int,
        label: str = "",
    ) -> None:
        """Compact a table that has more than ``max_deltas`` deltas.

        The deltas are merged into a single delta, or into a new base snapshot if they exceed half the base's size.
        """
        *deltas, base = self._current(name)
        if len(deltas) <= max_deltas:
            return
        delta_sizes = [
            self._files.size(self._path(table, delta))
            for delta in deltas
            for table in (name, f"{name}_stale")
        ]
        if 2 * sum(delta_sizes) > self._files.size(self._path(name, base)):
            self.replace_all({name: self.read(name, schema).sort(*keys)}, label)
        else:
            tombstones_df = self._scan(
                f"{name}_stale",
                [self._path(f"{name}_stale", delta) for delta in deltas],
            )
            df = self._resolve(name, deltas, schema).sort(*keys)
            tombstones_df = tombstones_df.select(*keys).distinct()
            self._write(
                {name: df, f"{name}_stale": tombstones_df},
                self._new_snapshot(label) + COMPACTED_SUFFIX,
            )

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        column: str,
        values: Iterable,
        *,
        keep_others: bool = True,
        label: str = "",
    ) -> None:
        """Overwrite the partitions where ``column`` is in ``values``. Those with no rows in ``df`` become empty."""
        snapshot = self._new_snapshot(label) + (PARTIAL_SUFFIX if keep_others else "")
        path = self._path(name, snapshot)
        _create_writer(df).partitionBy(column).parquet(path)
        for value in values:
            self._files.make_folder(f"{path}/{column}={value}")
        self._commit(snapshot)

    def replace_zooms(
        self, name: str, df: DataFrame, zooms: Iterable[int]
    ) -> DataFrame:
        """Overwrite the given zoom levels of a table partitioned by ``z`` and return the full table."""
        self.replace_partitions(name, df, "z", zooms)
        return self.read(name, df.schema)

    def append(
        self, name: str, df: DataFrame, part: str, *, first: bool = False
    ) -> None:
        """Append rows to a table, or overwrite it if ``first`` is set. Idempotent for a given ``part``."""
        labelled_df = df.withColumn("part", lit(part))
        self.replace_partitions(
            name, labelled_df, "part", [part], keep_others=not first
        )

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read the current state of a table."""
        if not (snapshots := self._current(name)):
            raise FileNotFoundError(f"There is no table {name} in {self.folder}")
        return self._resolve(name, snapshots, schema)

    def read_or_empty(self, name: str, schema: str) -> DataFrame:
        """Read a table, or return an empty DataFrame if it is missing, e.g. before a stream's first write."""
        return (
            self.read(name, schema)
            if self.snapshot(name)
            else create_local_table(self.spark, [], schema)
        )

    def new_artifact(self, name: str) -> str:
        """Return a unique path for a non-table artifact, such as a model. Paths sort chronologically."""
        return f"{self.folder}/{name}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"

    def snapshot(self, name: str) -> str | None:
        """Return the ID of a table's latest snapshot, or None if the table has never been written."""
        return next(self._committed(name), None)

    def has_label(self, name: str, label: str) -> bool:
        """Return whether a table's latest commit has ``label``, a single-word tag identifying the unit of work."""
        return label in (self.snapshot(name) or "").split("-")

    def partitions(self, name: str) -> dict[str, str]:
        """Map each partition of a table, such as ``z=7``, to the directory containing its current data."""
        partition_paths = {}
        for snapshot in self._committed(name):
            path = self._path(name, snapshot)
            for partition in self._files.folders(path):
                partition_paths.setdefault(partition, f"{path}/{partition}")
            if not snapshot.endswith(PARTIAL_SUFFIX):
                break
        return partition_paths

    def superseded(self, name: str) -> list[str]:
        """List the snapshot directories that the current state of a table no longer references."""
        active_paths = {
            path.rpartition("/")[0] for path in self.partitions(name).values()
        }
        active_paths.update(
            self._path(name, snapshot) for snapshot in self._current(name)
        )
        older_paths = [
            self._path(name, snapshot) for snapshot in self._committed(name)
        ][1:]
        return [path for path in older_paths if path not in active_paths]

    def _current(self, name: str) -> list[str]:
        """List the active deltas, newest first, followed by their base snapshot."""
        snapshots = []
        for snapshot in self._committed(name):
            snapshots.append(snapshot)
            if snapshot.endswith(COMPACTED_SUFFIX):
                snapshots.append(next(self._committed(name, deltas=False)))
            if not snapshots[-1].endswith(DELTA_SUFFIX):
                break
        return snapshots

    def _resolve(
        self, name: str, snapshots: list[str], schema: StructType | str | None
    ) -> DataFrame:
        read_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        paths = list(self.partitions(name).values()) or [
            self._path(name, snapshot) for snapshot in snapshots
        ]
        df = self._scan(name, paths, read_schema)
        if tombstone_paths := [
            self._path(f"{name}_stale", snapshot)
            for snapshot in snapshots
            if snapshot.endswith(DELTA_SUFFIX)
        ]:
            tombstones_df = self._scan(f"{name}_stale", tombstone_paths)
            key_conditions = [
                df[key].eqNullSafe(tombstones_df[key])
                for key in tombstones_df.columns
                if key != "snapshot"
            ]
            df = df.join(
                tombstones_df,
                [*key_conditions, df["snapshot"] < tombstones_df["snapshot"]],
                "anti",
            )
        return (
            df.drop("snapshot") if read_schema is None else df.select(read_schema.names)
        )

    def _scan(
        self, name: str, paths: list[str], schema: StructType | None = None
    ) -> DataFrame:
        reader = self.spark.read.option("basePath", f"{self.folder}/{name}")
        return (reader if schema is None else reader.schema(schema)).parquet(*paths)

    def _write(self, tables: dict[str, DataFrame], snapshot: str) -> dict[str, str]:
        paths = {name: self._path(name, snapshot) for name in tables}
        run_in_parallel(
            self.spark,
            *(
                partial(_create_writer(df).parquet, paths[name])
                for name, df in tables.items()
            ),
        )
        self._commit(snapshot)
        return paths

    def _committed(self, name: str, deltas: bool = True) -> Iterator[str]:
        for entry in reversed(self._files.names(f"{self.folder}/{name}")):
            snapshot = entry.removeprefix(SNAPSHOT_PREFIX)
            if (deltas or not snapshot.endswith(DELTA_SUFFIX)) and self._files.exists(
                f"{self.folder}/_commits/{snapshot}"
            ):
                yield snapshot

    def _new_snapshot(self, label: str = "") -> str:
        commits = self._files.names(f"{self.folder}/_commits")
        sequence_number = int(commits[-1].split("-")[0]) + 1 if commits else 1
        return f"{sequence_number:08d}-{uuid.uuid4().hex[:8]}" + (
            f"-{label}" if label else ""
        )

    def _commit(self, snapshot: str) -> None:
        self._files.touch(f"{self.folder}/_commits/{snapshot}")
        _log.info("Committed snapshot %s in %s", snapshot, self.folder)

    def _path(self, name: str, snapshot: str) -> str:
        return f"{self.folder}/{name}/{SNAPSHOT_PREFIX}{snapshot}"


def _create_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer with Parquet dictionary encoding disabled for polygon coordinates.

    Coordinates rarely repeat, and attempting to dictionary-encode them takes a third of a polygon table's write time.
    """
    return df.write.options(
        **{
            f"parquet.enable.dictionary#way.list.element.list.element.{axis}": False
            for axis in "xy"
        }
    )
