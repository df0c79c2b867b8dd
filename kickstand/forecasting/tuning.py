"""Tune the daily random forest's hyperparameters by cross-validation."""

import math
from collections.abc import Sequence
from functools import partial
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from kickstand.forecasting.examples import DAILY_FEATURES
from kickstand.forecasting.model import (
    Forecaster,
    build_random_forest,
    has_all_features,
    training_set,
)
from kickstand.parallel import run_in_parallel
from kickstand.sources.frames import create_literal_df
from kickstand.sources.scratch import materialize

_CV_RESULTS_SCHEMA = (
    "num_trees int, max_depth int, example_count bigint, mean_rmse double, cv_rmse double, "
    "is_best boolean"
)


class ForestParams(NamedTuple):
    """A hyperparameter combination. Simpler models sort first."""

    max_depth: int
    num_trees: int


def tune_forest(
    daily_examples: DataFrame,
    tree_counts: Sequence[int] = (10, 20),
    depths: Sequence[int] = (3, 5, 8),
    num_folds: int = 3,
) -> tuple[DataFrame, Forecaster]:
    """Run a grid search; return the cross-validation errors and the best model refit on all rows.

    Folds are grouped by label date. All stations share a date's weather, so a row-level split
    would leak: the forest could memorize dates instead of learning from the weather. If any fold
    is empty, cross-validation is skipped and the simplest model is selected.
    """
    spark = daily_examples.sparkSession
    fold = F.pmod(F.unix_date("label_date"), F.lit(num_folds))
    complete = daily_examples.filter(has_all_features(DAILY_FEATURES))
    examples = materialize(complete.withColumn("fold", fold), "examples")
    fold_stats = _summarize_fold_labels(examples, num_folds)
    count = sum(stats.rows for stats in fold_stats)

    param_grid = sorted(
        ForestParams(*params) for params in product(depths, tree_counts)
    )
    mean_rmse, cv_rmses, best_params = None, [None] * len(param_grid), param_grid[0]
    if len(fold_stats) == num_folds:
        fold_jobs = (
            partial(_compute_fold_sse, examples, held_out, param_grid)
            for held_out in range(num_folds)
        )
        cv_rmses = [
            math.sqrt(sum(fold_sses) / count)
            for fold_sses in zip(*run_in_parallel(spark, fold_jobs))
        ]
        mean_rmse = _compute_mean_baseline_rmse(fold_stats)
        _, best_params = min(zip(cv_rmses, param_grid))
    rows = [
        (
            params.num_trees,
            params.max_depth,
            count,
            mean_rmse,
            cv_rmse,
            params == best_params,
        )
        for params, cv_rmse in zip(param_grid, cv_rmses)
    ]
    best_model = Forecaster.fit(
        examples, DAILY_FEATURES, "label", build_random_forest(**best_params._asdict())
    )
    return create_literal_df(spark, rows, _CV_RESULTS_SCHEMA), best_model


def _compute_fold_sse(
    examples: DataFrame, held_out: int, sizes: Sequence[ForestParams]
) -> Row:
    """Fit each forest size on the other folds and return its held-out sum of squared errors."""
    with training_set(
        examples.filter(F.col("fold") != held_out), DAILY_FEATURES, "label"
    ) as training:
        fit_jobs = (
            partial(training.fit, build_random_forest(**params._asdict()))
            for params in sizes
        )
        models = run_in_parallel(examples.sparkSession, fit_jobs, at_once=3)
    validation_df = examples.filter(F.col("fold") == held_out)
    sse_exprs = []
    for index, model in enumerate(models):
        validation_df = model.score(validation_df, f"prediction_{index}")
        sse_exprs.append(F.sum((F.col(f"prediction_{index}") - F.col("label")) ** 2))
    return validation_df.agg(*sse_exprs).first()


def _summarize_fold_labels(examples: DataFrame, num_folds: int) -> list[Row]:
    fold_stats = examples.groupBy("fold").agg(
        F.count("*").alias("rows"),
        F.avg("label").alias("mean"),
        F.var_pop("label").alias("variance"),
    )
    return fold_stats.take(num_folds)


def _compute_mean_baseline_rmse(fold_stats: Sequence[Row]) -> float:
    row_count = sum(fold.rows for fold in fold_stats)
    label_sum = sum(fold.rows * fold.mean for fold in fold_stats)
    sse = 0.0
    for fold in fold_stats:
        train_mean = (label_sum - fold.rows * fold.mean) / (row_count - fold.rows)
        sse += fold.rows * (fold.variance + (fold.mean - train_mean) ** 2)
    return math.sqrt(sse / row_count)
