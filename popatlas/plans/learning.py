"""Machine learning jobs that impute missing values and fit the map's colour classes to the data."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr

from popatlas.functions.population import parse_population
from popatlas.functions.sql import is_in
from popatlas.functions.style import CLASS_FILLS, density_class
from popatlas.operators import density
from popatlas.operators.density import MUNICIPALITY
from popatlas.operators.grouping import aggregate
from popatlas.operators.joins import join_points_in_polygons
from popatlas.operators.learning import (
    classify_held_out,
    fit_fold_models,
    compute_natural_breaks,
    predict_held_out,
    assign_folds,
)
from popatlas.runtime import create_local_table, stage
from popatlas.sources.store import Store
from popatlas.sources.tables import read_features

SETTLEMENT_KINDS = ("city", "town", "village", "hamlet")


def learn_population(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Estimate the population of every municipality from its area and the points it contains.

    Fits a ridge regression in log space to the municipalities with exactly one population value. These get
    out-of-fold predictions from a model trained without their ``fold``. The full model is saved as
    ``population_model`` and reloaded to score the remaining municipalities. ``population_model_errors`` holds
    the held-out median absolute error in ln(1 + population), for both the model and a median-density baseline.
    """
    store = Store(spark, output)
    features_df = assign_folds(
        _build_municipality_features(*read_features(spark, source)),
        "osm_id",
        "label IS NOT NULL",
    )
    models = fit_fold_models(
        LinearRegression(regParam=1e-4, solver="normal"), features_df
    )
    if models[None]:
        model_path = store.new_artifact("population_model")
        models[None].save(model_path)
        models[None] = LinearRegressionModel.load(model_path)

    prediction_expr = (
        f"expm1(least(greatest(prediction, 0D), ln({2**31}))) AS predicted"
    )
    scored_df = predict_held_out(models, features_df).selectExpr(
        "osm_id", "population", "fold", prediction_expr, "area_km2"
    )
    estimates = store.replace("population_estimates", scored_df)
    store.replace(
        "population_model_errors",
        _compute_error_metrics(estimates.filter("fold IS NOT NULL")),
    )
    return estimates.drop("area_km2")


def learn_place_kind(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Classify each populated point as a city, town, village or hamlet.

    Points with an unrecognised place kind cannot be matched to a boundary. The naive Bayes classifier uses
    the population, the area of the smallest containing boundary, and whether any containing boundary has the
    point's name. Points already tagged with one of the four kinds get out-of-fold predictions from a model
    trained without their ``fold``. The confusion matrix is written to ``place_kind_confusion``.
    """
    store = Store(spark, output)
    features_df = assign_folds(
        _build_place_features(*read_features(spark, source)),
        "osm_id",
        is_in("place", SETTLEMENT_KINDS),
    )
    predictions = store.replace(
        "place_kinds", classify_held_out(features_df, "place").drop("features")
    )
    confusion_matrix = aggregate(
        predictions.filter("fold IS NOT NULL"),
        ["place", "predicted"],
        "count(*) AS n_points",
    )
    store.replace("place_kind_confusion", confusion_matrix)
    return predictions


def learn_density_breaks(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    n_classes: int = len(CLASS_FILLS),
) -> DataFrame:
    """Compute colour classes from natural breaks, for regions where the fixed doubling breaks fit poorly.

    Writes ``density_classes`` and returns the class of each boundary with exactly one population value. The
    lower bounds of all classes except the first can be passed to the map jobs as ``breaks``.
    """
    known_df = stage(
        density.get_known_boundaries(*read_features(spark, source)).select(
            "osm_id", "population_per_km2"
        )
    )
    bounds = compute_natural_breaks(known_df, "population_per_km2", n_classes)
    class_rows = [(class_id, lo, hi) for class_id, (lo, hi) in enumerate(bounds)]
    classes_df = create_local_table(
        spark, class_rows, "class_id int, class_lo double, class_hi double"
    )
    Store(spark, output).replace("density_classes", classes_df)
    classified_df = known_df.selectExpr(
        "*", f"{density_class([lo for lo, _ in bounds[1:]])} AS class_id"
    )
    return classified_df.join(classes_df, "class_id").select(
        *known_df.columns, *classes_df.columns
    )


def _build_municipality_features(polygons: DataFrame, points: DataFrame) -> DataFrame:
    parts = density.filter_admin_features(polygons, [MUNICIPALITY]).select(
        "polygon_id", "osm_id", "way"
    )
    contained_points = join_points_in_polygons(
        points.selectExpr("osm_id AS point_id", "place", "way.*"), parts
    )
    count_conditions = {"n_points": "true", "n_other": "place IS NULL"}
    count_conditions |= {
        f"n_{kind}": f"place = '{kind}'" for kind in (*SETTLEMENT_KINDS, "suburb")
    }
    counts = aggregate(
        contained_points,
        ["osm_id"],
        *(
            f"count_if({condition}) AS {name}"
            for name, condition in count_conditions.items()
        ),
    )
    feature_exprs = [
        "ln(area_km2)",
        *(f"log1p({name})" for name in count_conditions),
        "double(n_other = 0)",
        "pow(log1p(n_other), 2)",
    ]
    return (
        density.get_municipalities(polygons, points)
        .filter("area_km2 > 0")
        .join(counts, "osm_id", "left")
        .fillna(0, list(count_conditions))
        .withColumn("features", array_to_vector(array(*map(expr, feature_exprs))))
        .selectExpr(
            "osm_id", "population", "area_km2", "log1p(population) AS label", "features"
        )
    )


def _build_place_features(polygons: DataFrame, points: DataFrame) -> DataFrame:
    populated_points = points.filter(f"{parse_population()} IS NOT NULL")
    parts = density.filter_admin_features(polygons).selectExpr(
        "polygon_id", "name AS boundary_name", "way_area", "way"
    )
    boundary_stats = aggregate(
        join_points_in_polygons(
            populated_points.select("osm_id", "name", "way.*"), parts
        ),
        ["osm_id"],
        "any(name = boundary_name) AS namesake",
        "min(way_area) AS way_area",
    )
    features_expr = f"array(log1p({parse_population()}), log1p(greatest(way_area, 1E6D)), double(namesake IS TRUE))"
    return populated_points.join(boundary_stats, "osm_id", "left").selectExpr(
        "osm_id", "place", f"{features_expr} AS features"
    )


def _compute_error_metrics(held_out_df: DataFrame) -> DataFrame:
    median_density = held_out_df.selectExpr(
        "percentile_approx(population / area_km2, 0.5)"
    ).scalar()
    return held_out_df.withColumn(
        "baseline", median_density * col("area_km2")
    ).selectExpr(
        "count(*) AS n_held_out",
        "percentile_approx(abs(log1p(predicted) - log1p(population)), 0.5) AS model_error",
        "percentile_approx(abs(log1p(baseline) - log1p(population)), 0.5) AS baseline_error",
    )
