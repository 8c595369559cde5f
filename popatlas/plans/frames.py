"""Jobs that process frames: user-defined areas of interest for masking or measurement."""

from pyspark.sql import DataFrame, SparkSession

from popatlas.functions.geometry import SLIVER_AREA_M2, polygon_area, polygon_box
from popatlas.functions.sql import total
from popatlas.operators import density
from popatlas.operators.clipping import subdivide_polygons
from popatlas.operators.density import DEFAULT_COUNTRY, MUNICIPALITY
from popatlas.operators.frames import parse_frames
from popatlas.operators.grouping import aggregate
from popatlas.operators.intersection import (
    compute_overlap_areas,
    find_candidate_piece_pairs,
)
from popatlas.operators.joins import join_lookup
from popatlas.operators.overlay import subtract
from popatlas.runtime import checkpoint, run_in_parallel, stage
from popatlas.sources.store import Store
from popatlas.sources.tables import read_features, read_table


def load_frames(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Parse frames from WKT into Mercator polygons, writing invalid ones to ``rejected_frames``."""
    parsed = checkpoint(parse_frames(read_table(spark, source, "map_frames")))
    tables = Store(spark, output).replace_all(
        {
            "frames": _filter_valid_frames(parsed),
            "rejected_frames": parsed.filter("status != 'ok'").drop("polygons"),
        }
    )
    valid_frames = tables["frames"].selectExpr(
        "frame_id",
        "'ok' AS status",
        "size(polygons) AS n_polygons",
        "size(flatten(polygons)) - size(polygons) AS n_holes",
        "size(flatten(flatten(polygons))) AS n_vertices",
        f"{total(f'transform(polygons, way -> {polygon_area()})')} AS area_m2",
        *polygon_box("flatten(polygons)"),
    )
    return valid_frames.unionByName(
        tables["rejected_frames"].select("frame_id", "status"), allowMissingColumns=True
    )


def frame_masks(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    country: str = DEFAULT_COUNTRY,
) -> DataFrame:
    """Subtract a country from each frame to build its white-out mask. Returns no rows if the country is not found."""
    country_polygons = density.filter_country_polygons(
        read_table(spark, source, "map_polygons"), country
    )
    frames = checkpoint(
        _filter_valid_frames(
            parse_frames(read_table(spark, source, "map_frames"))
        ).filter(country_polygons.exists())
    )
    masks = Store(spark, output).replace(
        "frame_masks", subtract(frames, "frame_id", country_polygons)
    )
    return masks.selectExpr(
        "frame_id", "area_m2", "size(way) - 1 AS n_holes", *polygon_box()
    )


def frame_population(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each frame's population by areal weighting, assuming uniform density within each municipality."""
    polygons, points = read_features(spark, source)
    municipality_polygons = density.filter_admin_features(polygons, [MUNICIPALITY])

    def compute_mercator_densities() -> DataFrame:
        known_boundaries = density.get_known_boundaries(
            polygons, points, [MUNICIPALITY]
        )
        areas = municipality_polygons.selectExpr(
            "polygon_id", "osm_id", f"{polygon_area()} AS own_m2"
        )
        areas = areas.join(density.polygon_areas(municipality_polygons), "polygon_id")
        densities = join_lookup(
            areas,
            known_boundaries.selectExpr("osm_id", "population / area_km2 AS per_km2"),
            "osm_id",
        )
        return stage(
            densities.selectExpr(
                "polygon_id",
                "osm_id",
                "try_divide(per_km2 * area_km2, own_m2) AS per_m2",
            )
        )

    def compute_frame_overlaps() -> tuple[DataFrame, DataFrame]:
        frames = checkpoint(
            _filter_valid_frames(parse_frames(read_table(spark, source, "map_frames")))
        )
        candidate_pairs = find_candidate_piece_pairs(
            subdivide_polygons(municipality_polygons.select("polygon_id", "way")),
            subdivide_polygons(
                frames.selectExpr("frame_id", "explode(polygons) AS way")
            ),
        )
        overlaps = aggregate(
            compute_overlap_areas(candidate_pairs),
            ["frame_id", "polygon_id"],
            "sum(area_m2) AS overlap_m2",
        )
        return frames, stage(overlaps.filter(f"overlap_m2 > {SLIVER_AREA_M2}"))

    densities, (frames, overlaps) = run_in_parallel(
        spark, compute_mercator_densities, compute_frame_overlaps
    )
    estimates = aggregate(
        overlaps.join(densities, "polygon_id"),
        ["frame_id"],
        "int(count(DISTINCT osm_id)) AS n_municipalities",
        "sum(overlap_m2 * per_m2) AS population",
    )
    return frames.select("frame_id").join(estimates, "frame_id", "left").fillna(0)


def _filter_valid_frames(parsed: DataFrame) -> DataFrame:
    return parsed.filter("status = 'ok'").select("frame_id", "name", "polygons")
