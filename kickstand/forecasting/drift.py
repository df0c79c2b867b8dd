"""Measure feature drift between a model's training data and live data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kickstand.functions.measures import weighted_mean
from kickstand.sources.frames import create_literal_df


def compute_feature_drift(
    train_df: DataFrame, live_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return per-feature counts, means, live values outside the training range, and `distance`.

    `distance` is the exact Kolmogorov-Smirnov statistic. Each input is scanned once into a
    histogram, so only distinct values are sorted. Their number depends on the dates, hours and
    capacities in the data, not on the row count.
    """

    def unpivot_features(df: DataFrame, is_live: bool) -> DataFrame:
        numeric_df = df.select(*(F.col(name).cast("double") for name in features))
        return numeric_df.unpivot([], features, "feature", "value").withColumn(
            "live", F.lit(is_live)
        )

    counts = (
        unpivot_features(train_df, False)
        .union(unpivot_features(live_df, True))
        .groupBy("feature", "value")
    )
    counts = counts.agg(
        F.count_if(~F.col("live")).alias("train"), F.count_if("live").alias("live")
    )
    value = F.col("value")
    window = Window.partitionBy("feature")

    def sum_counts(count_col: str, condition: Column = value.isNotNull()) -> Column:
        return F.sum(F.when(condition, F.col(count_col)).otherwise(0))

    def ecdf(count_col: str) -> Column:
        return F.try_divide(
            sum_counts(count_col).over(window.orderBy(value)),
            sum_counts(count_col).over(window),
        )

    train_value = F.when(F.col("train") > 0, value)
    in_train_range = value.between(
        F.min(train_value).over(window), F.max(train_value).over(window)
    )
    cdf_gaps = counts.withColumns(
        {"gap": F.abs(ecdf("train") - ecdf("live")), "inside": in_train_range}
    )
    count_exprs = {
        "train_values": sum_counts("train"),
        "live_values": sum_counts("live"),
        "live_nulls": sum_counts("live", value.isNull()),
        "outside_range": sum_counts("live", ~F.col("inside")),
    }
    metrics = cdf_gaps.groupBy("feature").agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        weighted_mean("value", "train").alias("train_mean"),
        weighted_mean("value", "live").alias("live_mean"),
        F.max("gap").alias("distance"),
    )
    features_df = create_literal_df(
        live_df.sparkSession, [[name] for name in features], "feature string"
    )
    return features_df.join(metrics, "feature", "left").fillna(0, [*count_exprs])
