"""Tests for idempotency and failure recovery of table overwrites, merges and streams."""

import shutil
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from popatlas.plans import updates
from popatlas.plans.extracts import filter_extract
from popatlas.plans.importing import import_boundary_polygons
from popatlas.plans.layers import legend_table
from popatlas.plans.literal import density_table_literal
from popatlas.plans.tiles import build_tile_index
from popatlas.runtime import (
    run_in_parallel,
    new_scratch_folder,
    create_local_table,
    stage,
    temporary_scratch,
)
from popatlas.sources.keyed import KeyedTable
from popatlas.sources.store import Store
from popatlas.streaming import monitors, tables
from tests import world
from tests.compare import assert_same_rows, rows, get_expected_rows

pytestmark = pytest.mark.scenario


def remove_last_commit_markers(commits_dir: Path, count: int) -> None:
    """Delete the last `count` commit markers to simulate a crash between writing and committing."""
    for marker in sorted(commits_dir.glob("[0-9]*"), reverse=True)[:count]:
        marker.unlink()
        marker.with_name(f".{marker.name}.crc").unlink(missing_ok=True)


def test_failed_write_leaves_existing_tables_unchanged(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.replace_all({"a": spark.range(1), "b": spark.range(2)})
    with pytest.raises(Exception, match="made to fail"):
        store.replace_all(
            {
                "a": spark.range(10),
                "b": spark.range(20).filter("raise_error('made to fail') IS NULL"),
            }
        )
    store.replace("c", spark.range(3))
    assert [store.read(name).count() for name in "abc"] == [1, 2, 3]
    store.replace("a", store.read("a").union(store.read("b")))
    assert (store.read("a").count(), len(store.superseded("a"))) == (3, 1)


def test_merge_writes_only_upserted_rows(spark, tmp_path):
    table = KeyedTable(
        Store(spark, str(tmp_path)), "numbers", "id bigint, n int", ["id"]
    )
    table.create(spark.range(100_000).selectExpr("id", "0 AS n"))
    for _ in range(2):
        existing_files = set(tmp_path.rglob("*.parquet"))
        table.merge(spark.range(0, 100_000, 1000).selectExpr("id", "1 AS n"))
        new_files = set(tmp_path.rglob("*.parquet")) - existing_files
        assert sum(pq.read_metadata(file).num_rows for file in new_files) == 100 + 100
    assert table.read().selectExpr(
        "count(*)", "count_if(n = int(id % 1000 = 0))"
    ).first() == (100_000, 100_000)
    table.merge(table.read().limit(0), spark.range(100_000))
    assert table.read().isEmpty()


@pytest.mark.parametrize(("n_rows", "rewritten"), [(3, True), (100_000, False)])
def test_deltas_are_compacted_or_merged_into_base_snapshot(
    spark, tmp_path, n_rows, rewritten
):
    store = Store(spark, str(tmp_path))
    schema = "id bigint, n bigint"
    table = KeyedTable(store, "numbers", schema, ["id"], max_deltas=2)
    table.create(spark.range(n_rows).selectExpr("id", "0L AS n"))
    initial_snapshot = store.snapshot("numbers")
    table.merge(table.read().limit(0), spark.range(1))
    for batch_id in (0, 1, 1, 2, 3, 3):
        table.accumulate(
            create_local_table(spark, [(1, 1), (None, 10)], schema),
            f"batch{batch_id}",
            "sum(n) AS n",
        )
    assert dict(table.read().filter("id IS NULL OR id < 3").collect()) == {
        1: 4,
        2: 0,
        None: 40,
    }
    assert (
        any(path.endswith(initial_snapshot) for path in store.superseded("numbers"))
        == rewritten
    )
    assert not [
        file
        for file in table.read().inputFiles()
        for path in store.superseded("numbers")
        if path in file
    ]


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_folder(spark)


def test_temporary_scratch_removes_only_files_staged_in_its_context(spark):
    previously_staged_df = stage(spark.range(1))
    with temporary_scratch(spark):
        (files,) = run_in_parallel(spark, lambda: stage(spark.range(2)).inputFiles())
    assert files and not any(Path(urlparse(file).path).exists() for file in files)
    assert previously_staged_df.count() == 1


def test_rerunning_one_zoom_replaces_only_that_zoom(spark, handmade, tmp_path):
    output = str(tmp_path / "output")
    first_run = rows(build_tile_index(spark, handmade, output, zooms=[3, 11]))
    empty_source = world.write_tables(
        tmp_path / "empty", map_polygons=[], map_points=[], map_lines=[]
    )
    second_run = rows(build_tile_index(spark, empty_source, output, zooms=[11]))
    assert_same_rows(second_run, [row for row in first_run if row["z"] == 3])
    with pytest.raises(ValueError, match="zooms from 0 to 22"):
        build_tile_index(spark, handmade, output, zooms=[23])


def test_literal_table_has_no_duplicates_after_restart(spark, handmade, tmp_path):
    density_table_literal(spark, handmade, str(tmp_path))
    remove_last_commit_markers(tmp_path / "_commits", 3)
    restarted_df = density_table_literal(spark, handmade, str(tmp_path))
    assert_same_rows(
        rows(restarted_df), get_expected_rows(handmade, "density_table_literal")
    )


def test_filter_extract_is_idempotent(spark, handmade, tmp_path):
    first_run = rows(filter_extract(spark, handmade, str(tmp_path)))
    assert_same_rows(rows(filter_extract(spark, str(tmp_path))), first_run)


def test_late_arriving_changes_do_not_restore_deleted_elements(
    spark, handmade, tmp_path
):
    output = str(tmp_path / "output")
    merged_rows = rows(updates.apply_osm_changes(spark, handmade, output))
    late_changes = [
        change
        for change in world.build_change_feed(world.build_raw_elements())
        if change["action"] != "delete"
    ]
    source = world.write_tables(tmp_path / "late", osm_changes=late_changes)
    assert_same_rows(
        rows(updates.apply_osm_changes(spark, source, output)), merged_rows
    )


@pytest.mark.parametrize("imported_before", [False, True])
def test_polygon_update_recovers_from_crash_and_is_idempotent(
    spark, handmade, tmp_path, imported_before
):
    if imported_before:
        import_boundary_polygons(spark, handmade, str(tmp_path))
    updates.update_boundary_polygons(spark, handmade, str(tmp_path))
    remove_last_commit_markers(tmp_path / "_commits", 1)
    first_rerun, second_rerun = (
        rows(updates.update_boundary_polygons(spark, handmade, str(tmp_path)))
        for _ in range(2)
    )
    assert sorted((row["name"], row["rebuilt"]) for row in first_rerun) == [
        ("Bad way", True),
        ("Bow tie", False),
        ("Left", True),
        ("Right", True),
        ("Spur", True),
        ("Touching", False),
    ]
    assert_same_rows(second_rerun, first_rerun)


def test_density_upsert_matches_full_rebuild_and_is_idempotent(
    spark, handmade, tmp_path
):
    assert not updates.upsert_density_table(spark, handmade, str(tmp_path)).isEmpty()
    assert updates.upsert_density_table(spark, handmade, str(tmp_path)).isEmpty()
    stored_df = Store(spark, str(tmp_path)).read("density").drop("way")
    assert_same_rows(
        rows(stored_df), get_expected_rows(handmade, "stream_density_refresh")
    )


@pytest.mark.parametrize(
    ("stream", "feed", "lost_writes"),
    [
        (tables.stream_points_upsert, "osm_changes", 0),
        (tables.stream_density_refresh, "tag_edits", 1),
        (monitors.stream_expired_tiles, "tag_edits", 0),
        (monitors.stream_population_jumps, "tag_edits", 0),
        (monitors.stream_edits_by_district, "tag_edits", 1),
        (monitors.stream_tile_demand, "viewports", 0),
    ],
)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, handmade, tmp_path, stream, feed, lost_writes
):
    input_tables = world.tables()
    output = str(tmp_path / "output")
    midpoint = len(input_tables[feed]) // 2
    source = world.write_tables(
        tmp_path / "input", **input_tables | {feed: input_tables[feed][:midpoint]}
    )
    stream(spark, source, output)
    world.write_tables(Path(source), **{feed: input_tables[feed][midpoint:]})
    stream(spark, source, output, files_per_batch=1)
    remove_last_commit_markers(Path(output, "_commits"), lost_writes)
    for checkpoint_dir in Path(output, "_checkpoints").iterdir():
        remove_last_commit_markers(checkpoint_dir / "commits", 1)
    assert_same_rows(
        rows(stream(spark, source, output)),
        get_expected_rows(handmade, stream.__name__),
    )
    for lookup_table in (
        "node_versions",
        "points_by_name",
        "feature_boxes",
        "imported_populations",
        "point_districts",
    ):
        assert len(list(Path(output).glob(f"{lookup_table}/snapshot=*"))) <= 1
