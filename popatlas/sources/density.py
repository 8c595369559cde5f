"""Read and write the density table, which is the input of the map jobs.

The table is committed together with ``density_rules`` and labelled with fingerprints of the feature tables in its
source directory and in its own directory. Map jobs read it from the source directory; if it is missing or the
features there have changed, they recompute it with the same rules.

``transform`` reduces the geometry to what the job needs, such as a bounding box or a label point. When the table is
computed on the fly, it runs once per polygon and before any join, so the full geometries are never shuffled.
"""

import json
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from popatlas.operators import density
from popatlas.operators.density import DensityRules
from popatlas.operators.grouping import first_per_key
from popatlas.operators.hierarchy import build_density_rows
from popatlas.runtime import create_local_table, stage
from popatlas.schemas import TABLE_SCHEMAS
from popatlas.sources.keyed import KeyedTable
from popatlas.sources.store import Store
from popatlas.sources.tables import (
    FEATURE_TABLES,
    fingerprint,
    has_table,
    read_features,
    read_table,
)

Transform = Callable[[DataFrame], DataFrame]

_log = logging.getLogger(__name__)


def write_density(
    store: Store, source: str, rules: DensityRules, df: DataFrame | None = None
) -> DataFrame:
    """Overwrite the stored table with ``df``, which by default is built from the source features using ``rules``."""
    df = (
        build_density_rows(*read_features(store.spark, source), rules)
        if df is None
        else df
    )
    rules_df = create_local_table(
        store.spark, [(json.dumps(rules._asdict()),)], "rules string"
    )
    labels = f"{_source_fingerprint(store, 'from', source)}-{_source_fingerprint(store, 'beside', store.folder)}"
    return store.replace_all({"density": df, "density_rules": rules_df}, labels)[
        "density"
    ]


def read_stored_rules(store: Store) -> DensityRules | None:
    if store.snapshot("density_rules") is None:
        return None
    return DensityRules(
        **json.loads(store.read("density_rules", "rules string").first()[0])
    )


def is_built_from(store: Store, source: str, rules: DensityRules) -> bool:
    """Return whether the stored table was built from the current features of ``source`` using ``rules``."""
    fingerprint_matches = store.has_label(
        "density_rules", _source_fingerprint(store, "from", source)
    )
    return fingerprint_matches and json.dumps(read_stored_rules(store)) == json.dumps(
        rules
    )


def require_mergeable_rules(store: Store) -> DensityRules:
    """Return the stored rules or the defaults; raise if an existing table has no rules that support merging."""
    rules = read_stored_rules(store)
    if store.snapshot("density") and (rules is None or rules.literal):
        raise ValueError(
            f"Edits cannot be merged into the density table in {store.folder}; run density_table first"
        )
    return rules or DensityRules()


def open_density_table(store: Store, source: str, rules: DensityRules) -> KeyedTable:
    """Return the stored table for merging, building it first if it is missing or its features or rules differ."""
    if not is_built_from(store, source, rules):
        write_density(store, source, rules)
    return KeyedTable(store, "density", TABLE_SCHEMAS["density"], ["osm_id"])


def read_density(
    spark: SparkSession, source: str, transform: Transform = lambda polygons: polygons
) -> DataFrame:
    """Return all rows of the density table."""
    if (stored_df := _load_density(spark, source)) is not None:
        return transform(stored_df)
    polygons, points = read_features(spark, source)
    populations = stage(DensityRules().populations(polygons, points))
    return density.join_polygons(
        density.flag_extremes(populations),
        transform(density.select_density_polygons(polygons)),
    )


def read_top_rows(
    spark: SparkSession, source: str, transform: Transform = lambda polygons: polygons
) -> DataFrame:
    """Return one density row per polygon: the one with the highest population, which is rendered on top."""
    if (stored_df := _load_density(spark, source)) is not None:
        return transform(density.select_top_rows(stored_df))
    polygons, points = read_features(spark, source)
    max_populations = stage(
        first_per_key(
            DensityRules().populations(polygons, points), ["osm_id"], "population DESC"
        )
    )
    return density.join_polygons(
        max_populations, transform(density.select_density_polygons(polygons))
    )


def _load_density(spark: SparkSession, source: str) -> DataFrame | None:
    if not has_table(spark, source, "density"):
        return None
    store = Store(spark, source)
    if store.snapshot("density_rules"):
        is_stale = not store.has_label(
            "density_rules", _source_fingerprint(store, "beside", source)
        )
    else:
        density_snapshot = store.snapshot("density")
        is_stale = density_snapshot and any(
            (store.snapshot(name) or "") > density_snapshot for name in FEATURE_TABLES
        )
    if not is_stale:
        return read_table(spark, source, "density")
    if (rules := read_stored_rules(store)) is None or rules.literal:
        raise ValueError(
            f"The density table in {source} is older than the features there; build it again"
        )
    _log.warning(
        "The features in %s have changed, so their densities are derived again", source
    )
    return build_density_rows(*read_features(spark, source), rules)


def _source_fingerprint(store: Store, prefix: str, directory: str) -> str:
    return prefix + fingerprint(store.spark, directory, FEATURE_TABLES)
