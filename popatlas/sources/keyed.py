"""Stored tables that support upserts and lookups by key, for update and streaming jobs."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from popatlas.operators.grouping import aggregate
from popatlas.operators.joins import null_safe_filter_join, push_down_keys
from popatlas.runtime import stage
from popatlas.sources.store import Store

MAX_DELTAS = 16


class KeyedTable:
    """A merge-on-read table: each merge writes a delta with only the new rows and the keys that they replace."""

    def __init__(
        self,
        store: Store,
        name: str,
        schema: str,
        keys: Sequence[str],
        max_deltas: int = MAX_DELTAS,
    ):
        self._store = store
        self._name = name
        self._schema = schema
        self._keys = list(keys)
        self._max_deltas = max_deltas

    def exists(self) -> bool:
        return self._store.snapshot(self._name) is not None

    def create(self, df: DataFrame, label: str = "") -> None:
        self._store.replace_all(
            {self._name: df.sortWithinPartitions(self._keys)}, label
        )

    def read(self) -> DataFrame:
        return self._store.read_or_empty(self._name, self._schema)

    def rows_of(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows that match a row of the staged table ``keys_df``, whose first column prunes the scan."""
        return null_safe_filter_join(
            push_down_keys(self.read(), keys_df, keys_df.columns[0]),
            keys_df.distinct(),
            "semi",
        )

    def merge(
        self, df: DataFrame, stale_keys: DataFrame | None = None, label: str = ""
    ) -> None:
        """Delete the rows with a key in ``stale_keys`` and insert ``df``, in one commit.

        ``stale_keys`` must include the keys of ``df``, and defaults to them. The merge is idempotent.
        """
        if not self.exists():
            self.create(df, label)
            return
        if self._store.partitions(self._name):
            # Deltas require an unpartitioned base table.
            self.create(self.read())
        self._store.add_delta(
            self._name,
            df,
            (df if stale_keys is None else stale_keys).select(self._keys).distinct(),
            label,
        )
        self._store.compact(
            self._name, self._schema, self._keys, self._max_deltas, label
        )

    def accumulate(self, increments: DataFrame, label: str, *agg_exprs: str) -> None:
        """Aggregate staged ``increments`` (one row per key) into the table, unless its last commit has ``label``."""
        if not self.exists():
            self.create(increments, label)
        elif not self._store.has_label(self._name, label):
            existing_df = self.rows_of(increments.select(self._keys))
            self.merge(
                aggregate(existing_df.unionByName(increments), self._keys, *agg_exprs),
                increments,
                label,
            )


def get_or_build_lookup_table(
    store: Store,
    name: str,
    input_fingerprint: str,
    key: str,
    build: Callable[[], DataFrame],
) -> DataFrame:
    """Return a stored table sorted by ``key``, for ``push_down_keys``. It is built once per ``input_fingerprint``."""
    if not store.has_label(name, input_fingerprint):
        store.replace_all({name: stage(build()).sort(key)}, input_fingerprint)
    return store.read(name)
