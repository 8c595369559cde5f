"""A directory of <z>/<x>/<y>.png tiles that is updated in place, so its location never changes.

The ``web_tile_images`` table is the source of truth for file contents. ``web_tiles_pending`` acts as a write-ahead
log: affected tiles are recorded there before the image table changes, and cleared only after their files are written.
After a failure, the next job therefore completes the pending writes. Each file is written to a temporary path and
then moved, so readers never see a partial file.

As with tables, nothing is deleted. A tile that becomes empty is overwritten with a white image and listed in
``web_tiles_blank``, so that a retention policy can remove it.
"""

import json
import uuid

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from popatlas.functions.geometry import BBOX_AGGREGATES
from popatlas.functions.projection import mercator_to_lat, mercator_to_lon
from popatlas.functions.style import ATTRIBUTION
from popatlas.operators.grouping import aggregate
from popatlas.operators.web_tiles import (
    BLANK_PNG,
    TILE_PATH_EXPR,
    TILE_IMAGE_SCHEMA,
    TILE_KEY,
    Scene,
    draw,
)
from popatlas.operators.windows import with_tile_window
from popatlas.runtime import create_local_table, stage, get_task_count
from popatlas.sources.files import HadoopFileSystem, open_task_file_system
from popatlas.sources.keyed import KeyedTable
from popatlas.sources.store import Store

TILES_FOLDER = "web_tiles"
METADATA_FILE = "tiles.json"

_PENDING_TILES = "_unfinished_tiles"
_PENDING = "web_tiles_pending"
_BLANK = "web_tiles_blank"
_SETTINGS = "web_tile_settings"
_TILE_SCHEMA = "z int, x int, y int"
_SETTINGS_SCHEMA = "zooms array<int>, breaks array<double>"


class TileSet:
    """Manages the tiles in a store's ``web_tiles`` directory."""

    def __init__(self, store: Store):
        self._store = store
        self._images = KeyedTable(
            store,
            "web_tile_images",
            f"{_TILE_SCHEMA}, signature decimal(38), {TILE_IMAGE_SCHEMA}",
            TILE_KEY,
        )

    def settings(self) -> Row | None:
        """Return all ``zooms`` rendered so far and the latest class ``breaks``, or None if no tile set exists yet."""
        return self._store.read_or_empty(_SETTINGS, _SETTINGS_SCHEMA).first()

    def pictures(self) -> DataFrame:
        """Read the non-empty tile images."""
        return self._images.read().filter("colours IS NOT NULL")

    def update(self, scene: Scene) -> DataFrame:
        """Render and upsert the tiles at the scene's zoom levels whose signature has changed.

        Returns those tiles with their ``old_pixels`` and ``pixels``. Call ``save`` afterwards to write the files.
        """
        stored_df = self._images.read().filter(col("z").isin(list(scene.zooms)))
        signatures_df = scene.signatures.join(
            stored_df.selectExpr(*TILE_KEY, "signature AS old_signature"),
            TILE_KEY,
            "full",
        )
        stale_df = stage(
            signatures_df.filter("NOT signature <=> old_signature").drop(
                "old_signature"
            )
        )
        rendered_df = stage(draw(scene, stale_df))
        previous_df = stored_df.selectExpr(
            *TILE_KEY, "pixels AS old_pixels", "sha2(png, 256) AS old_digest"
        )
        comparison_df = rendered_df.selectExpr(
            *TILE_KEY, "pixels", "sha2(png, 256) AS digest"
        ).join(previous_df.join(stale_df.select(TILE_KEY), TILE_KEY), TILE_KEY, "left")
        if not stale_df.isEmpty():
            changed_df = comparison_df.filter("NOT digest <=> old_digest").select(
                TILE_KEY
            )
            self._store.replace(_PENDING, self._pending().union(changed_df).distinct())
            self._images.merge(rendered_df.filter("signature IS NOT NULL"), stale_df)
        self._remember(scene)
        return comparison_df.select(*TILE_KEY, "old_pixels", "pixels")

    def save(self) -> None:
        """Write all pending tile files, and rewrite the TileJSON metadata if it has changed."""
        spark = self._store.spark
        hadoop_fs = HadoopFileSystem(self._store.spark)
        hadoop_fs.make_folder(f"{self._store.folder}/{_PENDING_TILES}")
        store_uri = hadoop_fs.qualified(self._store.folder)
        pending_df = self._pending()
        if not pending_df.isEmpty():
            images_df = self.pictures().join(pending_df, TILE_KEY, "semi")
            tiles_df = pending_df.repartition(get_task_count(spark), *TILE_KEY).join(
                images_df, TILE_KEY, "left"
            )
            new_blank_df = _write_tiles(
                tiles_df.selectExpr(TILE_PATH_EXPR, "png"), store_uri
            )
            old_blank_df = self._store.read_or_empty(_BLANK, "path string").join(
                pending_df.selectExpr(TILE_PATH_EXPR), "path", "anti"
            )
            self._store.replace_all(
                {
                    _BLANK: old_blank_df.union(new_blank_df),
                    _PENDING: pending_df.limit(0),
                }
            )
        file_system, root = open_task_file_system(store_uri)
        metadata = json.dumps(self._description(), indent=2).encode()
        if _read_tile_file(file_system, root, METADATA_FILE) != metadata:
            _write_file_atomically(file_system, root, METADATA_FILE, metadata)

    def _pending(self) -> DataFrame:
        return self._store.read_or_empty(_PENDING, _TILE_SCHEMA)

    def _remember(self, scene: Scene) -> None:
        previous = self.settings()
        settings = sorted({*scene.zooms, *(previous.zooms if previous else ())}), [
            float(threshold) for threshold in scene.breaks
        ]
        if settings != previous:
            self._store.replace(
                _SETTINGS,
                create_local_table(self._store.spark, [settings], _SETTINGS_SCHEMA),
            )

    def _description(self) -> dict:
        """Build the TileJSON metadata. Bounds come from the highest-zoom tiles and are omitted for an empty set."""
        zooms = self.settings().zooms
        metadata = {
            "tilejson": "3.0.0",
            "tiles": ["{z}/{x}/{y}.png"],
            "scheme": "xyz",
            "format": "png",
            "minzoom": zooms[0],
            "maxzoom": zooms[-1],
            "attribution": ATTRIBUTION,
        }
        bboxes_df = aggregate(
            with_tile_window(self.pictures()),
            ["z"],
            *BBOX_AGGREGATES,
            "count(*) AS n_tiles",
        )
        bounds_sql = ", ".join(
            [
                mercator_to_lon("xmin"),
                mercator_to_lat("ymin"),
                mercator_to_lon("xmax"),
                mercator_to_lat("ymax"),
            ]
        )
        center_sql = f"{mercator_to_lon('((xmin + xmax) / 2)')}, {mercator_to_lat('((ymin + ymax) / 2)')}"
        extents_df = bboxes_df.selectExpr(
            "z",
            "n_tiles",
            f"array({bounds_sql}) AS bounds",
            f"array({center_sql}) AS middle",
        )
        if extents := sorted(extents_df.collect()):
            # Open the map at the highest zoom level where all the data fits in at most four tiles.
            initial_zoom = max(
                (extent.z for extent in extents if extent.n_tiles <= 4),
                default=extents[0].z,
            )
            metadata |= {
                "bounds": extents[-1].bounds,
                "center": [*extents[-1].middle, initial_zoom],
            }
        return metadata


def _write_tiles(tiles_df: DataFrame, store_uri: str) -> DataFrame:
    """Write each ``png`` to its ``path`` and return the paths of files overwritten with a blank image.

    The writes are lazy: they run as a side effect of evaluating the returned DataFrame.
    """

    def write_partition(batches):
        file_system, root = open_task_file_system(store_uri)
        for batch in batches:
            blank_paths = []
            for path, png in zip(batch["path"].to_pylist(), batch["png"].to_pylist()):
                if png is not None:
                    _write_file_atomically(file_system, root, path, png)
                elif _read_tile_file(file_system, root, path) is not None:
                    _write_file_atomically(file_system, root, path, BLANK_PNG)
                    blank_paths.append(path)
            yield pa.record_batch({"path": pa.array(blank_paths, pa.string())})

    return tiles_df.mapInArrow(write_partition, "path string")


def _read_tile_file(file_system: FileSystem, root: str, path: str) -> bytes | None:
    try:
        with file_system.open_input_stream(f"{root}/{TILES_FOLDER}/{path}") as file:
            return file.read()
    except FileNotFoundError:
        return None


def _write_file_atomically(
    file_system: FileSystem, root: str, path: str, content: bytes
) -> None:
    temp_path = f"{root}/{_PENDING_TILES}/{uuid.uuid4().hex}"
    target_path = f"{root}/{TILES_FOLDER}/{path}"
    with file_system.open_output_stream(temp_path) as file:
        file.write(content)
    file_system.create_dir(target_path.rpartition("/")[0])
    file_system.move(temp_path, target_path)
