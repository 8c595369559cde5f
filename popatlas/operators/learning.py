"""Cross-validated models and Fisher-Jenks natural breaks."""

from functools import partial

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame

from popatlas.functions.sql import total
from popatlas.operators.grouping import (
    aggregate,
    compute_cumulative_sums,
    union_by_name,
)
from popatlas.runtime import run_in_parallel, stage

NUM_FOLDS = 5

# Variance smoothing: stops a feature that is constant within a label from giving that label zero probability.
MIN_VARIANCE = 0.1

# Natural breaks are fitted to a histogram with at most twice this many bins.
HISTOGRAM_BINS = 1024


def assign_folds(df: DataFrame, key: str, labelled_condition: str) -> DataFrame:
    """Assign the rows matching ``labelled_condition`` to equal-sized folds, round-robin in order of the key's hash."""
    # Hashes are mapped to a log-uniform distribution because ``compute_cumulative_sums`` partitions on a log scale.
    hashed = stage(
        df.selectExpr("*", f"exp(pmod(xxhash64({key}), {2**48}) / {2**45}) AS lot")
    )
    labelled = hashed.filter(labelled_condition)
    unlabelled = hashed.filter(f"({labelled_condition}) IS NOT TRUE")
    folds = compute_cumulative_sums(labelled, "lot").selectExpr(
        "lot", f"int((up_to - 1) % {NUM_FOLDS}) AS fold"
    )
    return stage(union_by_name([labelled.join(folds, "lot"), unlabelled]).drop("lot"))


def fit_fold_models(
    estimator: Estimator, df: DataFrame
) -> dict[int | None, Model | None]:
    """Fit one model per held-out fold, plus one on all folds keyed by None; a model is None if it has no training data."""

    def fit(held_out_fold: int | None) -> Model | None:
        train_df = df.filter(
            "fold IS NOT NULL" if held_out_fold is None else f"fold != {held_out_fold}"
        )
        return (
            estimator.copy().fit(train_df)
            if set(non_empty_folds) - {held_out_fold}
            else None
        )

    non_empty_folds = df.selectExpr("collect_set(fold)").first()[0]
    folds = [*range(NUM_FOLDS), None]
    return dict(
        zip(
            folds,
            run_in_parallel(df.sparkSession, *(partial(fit, fold) for fold in folds)),
        )
    )


def predict_held_out(
    models: dict[int | None, Model | None], df: DataFrame
) -> DataFrame:
    """Score each fold with the model trained without it, and the unlabelled rows with the full model."""
    predictions = []
    for fold, model in models.items():
        fold_df = df.filter(df["fold"].eqNullSafe(fold))
        predictions.append(
            model.transform(fold_df)
            if model
            else fold_df.selectExpr("*", "double(NULL) AS prediction")
        )
    return union_by_name(predictions)


def classify_held_out(df: DataFrame, label: str) -> DataFrame:
    """Add the out-of-fold prediction, ``predicted``, and its probability, ``confidence``, for a small set of labels.

    Uses Gaussian naive Bayes on the ``features`` array. The model consists only of counts, means and variances,
    so a single aggregation fits the models for all folds, each excluding its own fold.
    """
    model_ids_expr = f"explode(array_remove(sequence(0, {NUM_FOLDS}), fold)) AS model"
    train_df = df.filter("fold IS NOT NULL").selectExpr(
        f"{label} AS label", "features", model_ids_expr
    )
    feature_stats = aggregate(
        train_df.selectExpr(
            "model", "label", "posexplode(features) AS (feature, value)"
        ),
        ["model", "label", "feature"],
        "count(*) AS n",
        "avg(value) AS mean",
        f"var_pop(value) + {MIN_VARIANCE} AS variance",
    )
    params_expr = "sort_array(collect_list(struct(feature, mean, variance))) AS fit"
    class_params = aggregate(feature_stats, ["model", "label", "n"], params_expr)
    models = stage(
        aggregate(
            class_params, ["model"], "collect_list(struct(label, n, fit)) AS classes"
        )
    )

    deviance = total(
        "zip_with(features, c.fit, (value, f) -> ln(f.variance) + pow(value - f.mean, 2) / f.variance)"
    )
    scores_expr = f"transform(classes, c -> struct(ln(c.n) - {deviance} / 2 AS score, c.label AS label)) AS scores"
    softmax_denominator = total(
        "transform(scores.score, score -> exp(score - array_max(scores.score)))"
    )
    return (
        df.selectExpr("*", f"coalesce(fold, {NUM_FOLDS}) AS model")
        .join(models, "model", "left")
        .selectExpr("*", scores_expr)
        .selectExpr(
            *df.columns,
            "array_max(scores).label AS predicted",
            f"1 / {softmax_denominator} AS confidence",
        )
    )


def compute_natural_breaks(
    df: DataFrame, value_expr: str, n_classes: int
) -> list[tuple[float, float]]:
    """Return the (min, max) value of each class, minimising the within-class variance of ln(1 + value).

    Spark reduces the rows to a bounded histogram whose bins are limited in both width and number of distinct
    values, so small inputs get one bin per value. Fisher's dynamic programming algorithm (1958) then groups the bins.
    """
    value_counts = stage(
        aggregate(df, [f"{value_expr} AS value"], "count(*) AS weight").selectExpr(
            "*", "log1p(value) AS v"
        )
    )
    ranked = value_counts.join(
        compute_cumulative_sums(value_counts, "value"), "value"
    ).withColumn("span", value_counts.selectExpr("max(v) - min(v)").scalar())
    histogram = aggregate(
        ranked,
        [
            f"(up_to - 1) * {HISTOGRAM_BINS} DIV total",
            f"floor(try_divide(v, span) * {HISTOGRAM_BINS})",
        ],
        "min(value) AS lo",
        "max(value) AS hi",
        "double(sum(weight)) AS weight",
        "sum(weight * v) AS moment",
    )
    bins = sorted(histogram.select("lo", "hi", "weight", "moment").collect())
    if not bins:
        return []
    lo, hi, weights, moments = np.array(bins).T
    class_ends = _find_optimal_class_ends(weights, moments, min(n_classes, len(bins)))
    return [
        (float(lo[start]), float(hi[end - 1]))
        for start, end in zip([0, *class_ends], class_ends)
    ]


def _find_optimal_class_ends(
    weights: np.ndarray, moments: np.ndarray, n_classes: int
) -> list[int]:
    """Return each class's exclusive end index. Maximising between-class variance minimises within-class variance."""
    centred_moments = moments - weights * moments.sum() / weights.sum()
    cum_weights, cum_moments = (
        np.concatenate([[0], np.cumsum(column)])
        for column in (weights, centred_moments)
    )
    class_weight = cum_weights - cum_weights[:, None]
    class_moment = cum_moments - cum_moments[:, None]
    gain = np.where(
        class_weight > 0, class_moment**2 / np.maximum(class_weight, 1), -np.inf
    )
    best_gain, backpointers = gain[0], []
    for _ in range(n_classes - 1):
        candidates = best_gain[:, None] + gain
        best_gain = candidates.max(axis=0)
        backpointers.append(candidates.argmax(axis=0))
    class_ends = [len(weights)]
    for best_splits in reversed(backpointers):
        class_ends.insert(0, int(best_splits[class_ends[0]]))
    return class_ends
