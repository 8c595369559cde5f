"""Reprojection of polygons to the equal-area projection."""

from pyspark.sql import DataFrame

from popatlas.functions.projection import EUROPE_CENTRE, EqualAreaProjection
from popatlas.kernels.ragged import Rings
from popatlas.operators.batches import map_batches
from popatlas.schemas import POLYGON


def to_equal_area(
    polygons: DataFrame, centre: tuple[float, float] = EUROPE_CENTRE
) -> DataFrame:
    """Reproject the vertices of ``way`` from Mercator to the equal-area projection, without densifying edges.

    Uses NumPy because Spark interprets array lambdas, which is ten times slower for a formula this long.
    """
    projection = EqualAreaProjection(centre)

    def process_batch(batch):
        rings = Rings.from_arrow(batch["way"])
        projected = rings._replace(points=projection.project(rings.points))
        yield batch.drop_columns(["way"]).append_column(
            "way", projected.to_arrow(batch.num_rows)
        )

    return map_batches(polygons, process_batch, ["way"], f"way {POLYGON}")
