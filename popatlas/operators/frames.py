"""Parse user-drawn areas from well-known text (WKT) into validated Mercator polygons."""

from pyspark.sql import DataFrame

from popatlas.functions.projection import (
    MERCATOR_HALF_EXTENT,
    in_mercator_bounds,
    to_mercator,
)
from popatlas.functions.sql import double, let
from popatlas.functions.wkt import normalise_wkt, parse_wkt_polygons
from popatlas.operators.intersection import with_validity
from popatlas.runtime import repartition_if_small

LONLAT_SRID, MERCATOR_SRID = 4326, 3857


def parse_frames(frames: DataFrame) -> DataFrame:
    """Add ``status`` ('ok' or the first validation error) and, for valid frames, the Mercator ``polygons``."""
    in_range = (
        f"if(srid = {LONLAT_SRID}, abs(v.x) <= 180 AND {in_mercator_bounds('v.y')}, "
        f"greatest(abs(v.x), abs(v.y)) <= {double(MERCATOR_HALF_EXTENT)})"
    )
    error_expr = f"""CASE
        WHEN drawn IS NULL THEN 'bad_text'
        WHEN srid IS NULL OR srid NOT IN ({LONLAT_SRID}, {MERCATOR_SRID}) THEN 'bad_srid'
        WHEN exists(flatten(drawn), ring -> size(ring) < 4 OR ring[0] != element_at(ring, -1)) THEN 'open_ring'
        WHEN NOT forall(flatten(flatten(drawn)), v -> {in_range}) THEN 'out_of_range' END"""
    polygons_expr = f"""CASE
        WHEN fault IS NOT NULL THEN array()
        WHEN srid = {MERCATOR_SRID} THEN drawn
        ELSE transform(drawn, rings -> transform(rings, ring -> {to_mercator("ring")})) END"""
    parsed = (
        repartition_if_small(frames)
        .selectExpr(
            "*",
            f"{let('text', normalise_wkt('wkt'), parse_wkt_polygons('text'))} AS drawn",
        )
        .selectExpr("*", f"{error_expr} AS fault")
        .selectExpr("* EXCEPT (drawn)", f"{polygons_expr} AS polygons")
    )
    return with_validity(parsed).selectExpr(
        "* EXCEPT (fault, valid)",
        "coalesce(fault, if(valid, 'ok', 'invalid')) AS status",
    )
