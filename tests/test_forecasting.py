"""Tests for forecasting models: holdout accuracy, data leakage and job outputs."""

import json
import math
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark import SparkContext
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from kickstand.forecasting import evaluation, next_hour, rhythms, tuning
from kickstand.forecasting.examples import (
    DAILY_FEATURES,
    HOURLY_FEATURES,
    build_next_day_examples,
)
from kickstand.forecasting.model import Forecaster, build_random_forest, training_set
from kickstand.jobs import forecast
from kickstand.plans import forecasts, streams
from kickstand.sources.dataset import Dataset
from tests.plain import (
    assert_tables_equal,
    read_csv_rows,
    run_reference_query,
    frame,
    run_sql_with_shared_relations,
)

FEATURE_LABELS = ["Temperature", "Wind Speed", "Cloudiness", "Hour of Day", "Capacity"]
READING_FEATURES = "temperature, wind_speed, cloudiness, status_hour AS hour_of_day"


def table(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def rmse(errors) -> float:
    return math.sqrt(np.mean(np.square(errors)))


def read_json_record(directory):
    (line,) = [
        line
        for part in directory.glob("*.json")
        for line in part.read_text().splitlines()
    ]
    return json.loads(line)


@pytest.fixture(scope="module")
def hourly(small_data):
    return (
        run_reference_query("next_hour_examples", small_data)
        .to_pandas()
        .dropna(subset=HOURLY_FEATURES)
    )


def get_test_split_mask(hourly):
    dates = sorted(set(hourly.hour_start.dt.date))
    return hourly.hour_start.dt.date >= dates[-math.ceil(len(dates) / 5)]


def test_forecast_job_outputs_use_same_split_and_model(
    spark, awkward_data, small_data, tmp_path
):
    for data_dir in (awkward_data, small_data):
        run = forecast.run_forecast(
            spark, Dataset(spark, data_dir).topics, str(tmp_path)
        )
    examples = run_reference_query("forecast_examples", small_data).to_pandas()
    scored = table(run.predictions())
    key_and_label = ["station_id", "status_date", "info_offset", "utilization_rate"]
    matched = scored.merge(examples, on=key_and_label)
    assert len(matched) == len(scored) == len(examples.dropna(subset=DAILY_FEATURES))
    assert np.allclose(np.stack(matched.features), matched[DAILY_FEATURES])

    train = scored[~scored.is_test]
    test = scored[scored.is_test]
    errors = test.prediction - test.utilization_rate
    assert 0.16 < len(test) / len(scored) < 0.24
    assert rmse(errors) < rmse(train.utilization_rate.mean() - test.utilization_rate)
    assert scored.prediction.between(
        train.utilization_rate.min(), train.utilization_rate.max()
    ).all()

    importance_rows = read_csv_rows(tmp_path / "feature_importances")
    importances = {row["Feature"]: float(row["Importance"]) for row in importance_rows}
    assert list(importances) == FEATURE_LABELS and sum(
        importances.values()
    ) == pytest.approx(1)
    assert read_json_record(tmp_path / "run_metadata") == {
        "rmse": pytest.approx(rmse(errors)),
        "mae": pytest.approx(errors.abs().mean()),
        "number_of_features": 5,
        "feature_importances": importances,
        "data_points": {
            "training_data_count": len(train),
            "testing_data_count": len(test),
        },
        "example_count": len(scored),
        "skipped_count": len(examples) - len(scored),
    }
    written = read_csv_rows(tmp_path / "predictions")
    preview = read_csv_rows(tmp_path / "predictions_preview")
    assert list(written[0]) == [
        "features",
        "utilization_rate",
        "prediction",
        "station_id",
        "name",
    ]
    assert sorted(float(row["prediction"]) for row in written) == sorted(
        test.prediction
    )
    assert len({tuple(row.values()) for row in preview}) == 20
    assert all(row in written for row in preview)


def test_loaded_model_reproduces_predictions_and_requires_all_features(
    spark, awkward_data
):
    actual_df = forecasts.saved_model_scoring(spark, awkward_data)
    features_sql = f"""
        SELECT station_id, last_reported, {READING_FEATURES},
               (SELECT capacity FROM topic_info i WHERE i.station_id = r.station_id
                ORDER BY i.msg_offset DESC LIMIT 1) AS capacity
        FROM topic_days r LEFT JOIN topic_conditions USING (status_date)
        QUALIFY last_reported = max(last_reported) OVER (PARTITION BY station_id)"""
    assert_tables_equal(
        actual_df.select(actual_df.columns[:-2]),
        run_sql_with_shared_relations(features_sql, awkward_data),
    )
    scored = table(actual_df)
    assert scored.prediction.equals(scored.prediction_before_save)
    assert scored.prediction.isna().equals(scored[DAILY_FEATURES].isna().any(axis=1))
    assert 0 < scored.prediction.count() < len(scored)


def test_stream_scores_every_valid_message(spark, awkward_data):
    actual_df = streams.stream_forecast_scoring(spark, awkward_data)
    features_sql = f"""
        SELECT r.msg_offset, station_id, {READING_FEATURES}, capacity
        FROM topic_readings r LEFT JOIN directory USING (station_id)
        LEFT JOIN topic_conditions USING (status_date)"""
    assert_tables_equal(
        actual_df.drop("prediction"),
        run_sql_with_shared_relations(features_sql, awkward_data),
    )
    scored = table(actual_df)
    labels = (
        run_reference_query("next_day_feature_vectors", awkward_data).to_pandas().label
    )
    assert scored.prediction.isna().equals(scored[DAILY_FEATURES].isna().any(axis=1))
    assert scored.prediction.dropna().between(labels.min(), labels.max()).all()
    assert scored.groupby(DAILY_FEATURES).prediction.nunique().max() == 1


def test_model_trained_on_single_example_predicts_its_label(spark):
    df = frame(spark, [(1.0, 0.75), (None, 0.1)], "x double, y double")
    model = Forecaster.fit(df, ["x"], "y", build_random_forest())
    assert [row.prediction for row in model.score(df).collect()] == [0.75, None]
    assert model.importances() == {"x": 0}


@pytest.mark.parametrize("count", [2, 5, 5_000])
def test_forest_uses_bagging_and_predicts_within_label_range(spark, count):
    df = spark.range(count).withColumn("y", 100 + F.col("id") % 2)
    model = Forecaster.fit(df, ["id"], "y", build_random_forest())
    forest = model.pipeline.stages[1]
    assert (forest.getBootstrap(), len(forest.trees), forest.getMaxDepth()) == (
        True,
        20,
        5,
    )
    assert table(model.score(df)).prediction.between(100, 101).all()


def test_constant_feature_has_zero_importance(spark):
    df = spark.range(200).select(
        F.lit(1).alias("flat"), "id", (F.col("id") / 200).alias("y")
    )
    assert Forecaster.fit(
        df, ["flat", "id"], "y", build_random_forest()
    ).importances() == {"flat": 0, "id": 1}


def test_forest_is_independent_of_input_partitioning_and_parallelism(
    spark, monkeypatch
):
    df = spark.range(60_000).withColumns({"x": F.col("id") % 97, "y": F.sin("id")})
    predictions = []
    inputs_by_parallelism = {
        1: df.coalesce(1),
        64: df.repartition(5).sortWithinPartitions("x"),
    }
    for parallelism, input_df in inputs_by_parallelism.items():
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        with training_set(input_df, ["x"], "y") as training:
            partition_sizes = (
                training.rows.groupBy(F.spark_partition_id()).count().collect()
            )
            model = training.fit(build_random_forest(num_trees=3, max_depth=2))
        assert [row["count"] for row in partition_sizes] == pytest.approx(
            [20_000] * 3, rel=0.05
        )
        predictions.append(model.score(df.where("id < 97")).toArrow())
    assert_tables_equal(*predictions)


def test_errors_by_segment_cover_test_rows_once_per_dimension(spark, hourly):
    scored = hourly.assign(
        is_test=get_test_split_mask(hourly), prediction=hourly.current_utilization / 2
    )
    predictions_df = spark.createDataFrame(pa.table(scored.drop(columns="hour_start")))
    actual = table(evaluation.compute_errors_by_segment(predictions_df))
    test = scored[scored.is_test]
    errors = test.prediction - test.next_utilization
    for dimension, segment in (
        ("hour_of_day", test.hour_of_day),
        ("capacity", test.capacity // 10 * 10),
        ("percent_full", np.floor(test.current_utilization * 10) * 10),
    ):
        metrics = actual[actual.dimension == dimension].sort_values("segment")
        groups = errors.groupby(segment)
        assert dict(zip(metrics.segment, metrics.examples)) == groups.size().to_dict()
        assert np.allclose(metrics.bias, groups.mean()) and np.allclose(
            metrics.rmse, groups.agg(rmse)
        )


def test_dropped_pairs_are_reported(spark, awkward_data, tmp_path):
    pairs_df = build_next_day_examples(*Dataset(spark, awkward_data).archives)
    kept_count = forecast.build_feature_vectors(pairs_df, str(tmp_path)).count()
    dropped_count = int(table(pairs_df)[DAILY_FEATURES].isna().any(axis=1).sum())
    assert dropped_count > 0
    report = read_json_record(tmp_path / "feature_vector_counts")
    assert report == {"kept_pairs": kept_count, "dropped_pairs": dropped_count}


def test_next_hour_forecast_is_comparable_to_baselines_on_holdout(
    spark, small_data, hourly, tmp_path
):
    examples_df = forecasts.next_hour_examples(spark, small_data)
    scored = table(forecast.run_next_hour_forecast(examples_df, str(tmp_path)))
    assert len(scored) == len(hourly) and scored.is_test.equals(
        get_test_split_mask(scored)
    )
    train = scored[~scored.is_test]
    test = scored[scored.is_test]
    metrics = {
        "model_rmse": rmse(test.prediction - test.next_utilization),
        "persistence_rmse": rmse(test.current_utilization - test.next_utilization),
        "mean_rmse": rmse(train.next_utilization.mean() - test.next_utilization),
    }
    assert metrics["model_rmse"] < min(
        metrics["mean_rmse"], 1.05 * metrics["persistence_rmse"]
    )
    saved_metrics = read_json_record(tmp_path / "next_hour_errors")
    assert {name: saved_metrics[name] for name in metrics} == pytest.approx(metrics)
    saved_model = PipelineModel.load(f"{tmp_path}/next_hour_model")
    rescored_df = saved_model.transform(
        spark.createDataFrame(pa.table(scored[HOURLY_FEATURES]))
    )
    assert table(rescored_df.select("prediction")).prediction.equals(scored.prediction)


@pytest.mark.parametrize("data", ["awkward_data", "small_data"])
def test_coming_hour_forecast_uses_current_reading(spark, request, data):
    data_dir = request.getfixturevalue(data)
    latest_weather_sql = ", ".join(f"""(SELECT avg({name}) FROM archived_weather
             WHERE {name} IS NOT NULL AND observed_at < r.hour_start + INTERVAL 2 HOUR
             GROUP BY date_trunc('hour', observed_at) ORDER BY max(observed_at) DESC LIMIT 1
            ) AS {name}""" for name in DAILY_FEATURES[:3])
    features_sql = f"""
        SELECT station_id, last_reported, hour_start + INTERVAL 1 HOUR AS forecast_hour,
               status_hour AS hour_of_day, capacity, {latest_weather_sql},
               utilization_rate AS current_utilization
        FROM current_reports r LEFT JOIN directory USING (station_id)"""
    actual_df = forecasts.coming_hour_forecast(spark, data_dir)
    assert_tables_equal(
        actual_df.drop("prediction"),
        run_sql_with_shared_relations(features_sql, data_dir),
    )
    scored = table(actual_df)
    assert scored.prediction.isna().equals(scored[HOURLY_FEATURES].isna().any(axis=1))
    if data == "small_data":
        assert 0 < (scored.prediction - scored.current_utilization).abs().median() < 0.1


def test_holdout_labels_do_not_leak_into_training(spark, tiny_data):
    examples_df = next_hour.split_by_date(
        forecasts.next_hour_examples(spark, tiny_data)
    )
    training_label = F.when(~F.col("is_test"), F.col("next_utilization"))
    masked_df = examples_df.withColumn("next_utilization", training_label)
    predictions_df = next_hour.fit_utilization_model(examples_df).score(examples_df)
    masked_predictions_df = next_hour.fit_utilization_model(masked_df).score(
        examples_df
    )
    assert_tables_equal(predictions_df, masked_predictions_df.toArrow())


def test_empty_station_risk_has_high_auc_and_is_calibrated(spark, small_data, hourly):
    scored = table(forecasts.empty_station_risk(spark, small_data))
    assert (
        len(scored) == get_test_split_mask(hourly).sum()
        and scored.risk.between(0, 1).all()
    )
    positive_count = scored.next_empty.sum()
    negative_count = (~scored.next_empty).sum()
    auc = (
        scored.risk.rank()[scored.next_empty].mean() - (positive_count + 1) / 2
    ) / negative_count
    assert auc >= 0.8
    assert scored.risk.mean() == pytest.approx(scored.next_empty.mean(), abs=0.05)


def test_backtest_trains_only_on_earlier_dates(spark, small_data, hourly):
    label_date = (hourly.hour_start + pd.Timedelta(hours=1)).dt.date
    rows = sorted(forecasts.forecast_backtest(spark, small_data).collect())
    assert [row.test_date for row in rows] == sorted(set(label_date))[-3:]
    for row in rows:
        train = hourly[label_date < row.test_date]
        test = hourly[label_date == row.test_date]
        assert (row.train_count, row.test_count) == (len(train), len(test))
        labels = test.next_utilization
        assert row.persistence_rmse == pytest.approx(
            rmse(test.current_utilization - labels)
        )
        assert row.mean_rmse == pytest.approx(
            rmse(train.next_utilization.mean() - labels)
        )
        assert row.mae <= row.rmse < row.mean_rmse


def test_tuning_saves_model_with_lowest_cv_rmse(spark, small_data, tmp_path):
    pairs_df = build_next_day_examples(*Dataset(spark, small_data).archives)
    rows = forecast.run_tuning(pairs_df, str(tmp_path)).collect()
    examples = run_reference_query("next_day_feature_vectors", small_data).to_pandas()
    fold = (pd.to_datetime(examples.label_date) - pd.Timestamp(0)).dt.days % 3
    out_of_fold_mean = fold.map({k: examples.label[fold != k].mean() for k in range(3)})
    (best,) = [row for row in rows if row.is_best]
    assert sorted(row[:2] for row in rows) == list(product((10, 20), (3, 5, 8)))
    assert best.example_count == len(examples)
    assert best.mean_rmse == pytest.approx(rmse(out_of_fold_mean - examples.label))
    assert best.cv_rmse == min(row.cv_rmse for row in rows) < best.mean_rmse
    saved_forest = Forecaster.load(forecast.model_path(str(tmp_path))).pipeline.stages[
        1
    ]
    assert (len(saved_forest.trees), saved_forest.getMaxDepth()) == best[:2]


def test_tuning_with_empty_fold_selects_simplest_forest(spark, awkward_data):
    pairs_df = build_next_day_examples(*Dataset(spark, awkward_data).archives)
    errors_df, model = tuning.tune_forest(
        pairs_df.where(F.unix_date("label_date") % 3 != 0)
    )
    assert {(row.cv_rmse, row.mean_rmse) for row in errors_df.collect()} == {
        (None, None)
    }
    assert [row[:2] for row in errors_df.where("is_best").collect()] == [(10, 3)]
    assert model.is_trained


def test_stations_are_assigned_to_nearest_centroid(spark, small_data):
    clustered = table(forecasts.station_profile_clusters(spark, small_data)).set_index(
        "station_id"
    )
    reports = run_reference_query("rolling_utilization", small_data).to_pandas()
    reports = reports.dropna(subset="utilization_rate")
    hour = reports.last_reported // 3_600 % 24
    by_hour = reports.pivot_table("utilization_rate", "station_id", hour)
    by_hour = by_hour.T.fillna(reports.groupby("station_id").utilization_rate.mean()).T
    profiles = np.stack(clustered.profile)
    assert len(clustered) == len(by_hour) and np.allclose(
        profiles, by_hour.loc[clustered.index]
    )
    assert set(clustered.cluster) == {0, 1, 2, 3}
    centroids = np.stack(
        [profiles[clustered.cluster == cluster].mean(axis=0) for cluster in range(4)]
    )
    nearest_cluster = np.linalg.norm(profiles[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert (nearest_cluster == clustered.cluster).mean() >= 0.95


def test_fewer_profiles_than_clusters_get_one_cluster_each(spark):
    status_df = frame(
        spark,
        [
            (0, "a", 0, 1, 1),
            (1, "b", 0, 2, 2),
            (2, "c", 0, 0, 5),
            (3, "unrated", 0, 0, 0),
        ],
        "msg_offset bigint, station_id string, last_reported bigint, num_bikes_available int, "
        "num_docks_available int",
    )
    a, b, c = (
        row.cluster for row in sorted(rhythms.cluster_stations(status_df).collect())
    )
    assert a == b != c
