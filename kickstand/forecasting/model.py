"""Random forest pipelines that store their feature columns and handle missing values."""

import math
import operator
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.functions.draws import SEED
from kickstand.sources.frames import cached

# Training rows per task: fewer do not justify the task overhead, more exceed memory once bagged.
# Within these bounds, the task count grows to a fixed target, independent of cluster size.
_MIN_ROWS_PER_TASK = 20_000
_MAX_ROWS_PER_TASK = 1_000_000
_TARGET_TASK_COUNT = 16


def build_random_forest(
    num_trees: int = 20, max_depth: int = 5
) -> RandomForestRegressor:
    """Build the random forest regressor used for all forecasts."""
    return RandomForestRegressor(
        numTrees=num_trees, maxDepth=max_depth, maxBins=32, seed=SEED
    )


def has_all_features(features: Sequence[str]) -> Column:
    """Return whether all feature columns are non-null."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in features))


@dataclass(frozen=True)
class Forecaster:
    """A self-contained pipeline that computes `prediction` from feature columns.

    Its stages are a vector assembler, a random forest and a SQL post-processing step, or only the
    assembler if there was no training data.
    """

    pipeline: PipelineModel

    @classmethod
    def untrained(cls, features: Sequence[str]) -> "Forecaster":
        """Create a forecaster that always predicts null."""
        assembler = VectorAssembler(
            inputCols=features, outputCol="_features", handleInvalid="keep"
        )
        return cls(PipelineModel([assembler]))

    @staticmethod
    def fit(
        examples: DataFrame,
        features: Sequence[str],
        label: str,
        estimator: RandomForestRegressor,
        baseline: str = "0",
    ) -> "Forecaster":
        """Fit one model; see `training_set`."""
        with training_set(examples, features, label, baseline=baseline) as training:
            return training.fit(estimator)

    @classmethod
    def load(cls, path: str) -> "Forecaster":
        """Load a forecaster written by `save`."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model with its feature order, overwriting any existing model."""
        self.pipeline.write().overwrite().save(path)

    @property
    def features(self) -> list[str]:
        return self.pipeline.stages[0].getInputCols()

    @property
    def is_trained(self) -> bool:
        return len(self.pipeline.stages) > 1

    def importances(self) -> dict[str, float]:
        """Return the feature importances, all 0 if the model is untrained or has no splits."""
        if not self.is_trained:
            return dict.fromkeys(self.features, 0.0)
        scores = self.pipeline.stages[1].featureImportances.toArray().tolist()
        return dict(zip(self.features, scores))

    def score(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add the prediction column, which is null where a feature is missing."""
        if not self.is_trained:
            return df.withColumn(output_col, F.lit(None).cast("double"))
        scored = self.pipeline.transform(
            df.select(F.struct("*").alias("row"), *self.features)
        )
        return scored.select("row.*", F.col("prediction").alias(output_col))


@dataclass(frozen=True)
class TrainingSet:
    """Prepared training examples and their target range, reusable across fits."""

    rows: DataFrame
    count: int
    features: Sequence[str]
    baseline: str
    least: float | None
    greatest: float | None

    def fit(self, estimator: RandomForestRegressor) -> Forecaster:
        """Fit a copy of the estimator, or return an untrained forecaster if there are no rows."""
        untrained = Forecaster.untrained(self.features)
        if not self.count:
            return untrained
        estimator = estimator.copy().setParams(
            featuresCol="_features",
            labelCol="_target",
            weightCol="_weight",
            predictionCol="_vote",
        )
        forest = estimator.fit(untrained.pipeline.transform(self.rows))
        return Forecaster(
            PipelineModel([*untrained.pipeline.stages, forest, self._last_step()])
        )

    def _last_step(self) -> SQLTransformer:
        """Build the stage that clips the forest's output to the target range and adds the baseline.

        Clipping is needed because a tree with an empty bootstrap sample predicts 0.
        """
        has_features = " AND ".join(f"`{name}` IS NOT NULL" for name in self.features)
        clipped = f"least(greatest(_vote, {self.least!r}D), {self.greatest!r}D)"
        prediction = f"if({has_features}, {self.baseline} + {clipped}, NULL)"
        return SQLTransformer(
            statement=f"SELECT *, {prediction} AS prediction FROM __THIS__"
        )


@contextmanager
def training_set(
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    weight: Column | None = None,
    baseline: str = "0",
) -> Iterator[TrainingSet]:
    """Prepare the examples that have all features. They are read twice, so materialize them first.

    The target is the residual of the label from `baseline`, a SQL expression over the features.

    Features compress so well that partitions based on file size would run out of memory, so they
    are sized by row count instead. Bootstrap sampling depends on row order, so rows are
    partitioned and sorted by a content hash. A rerun on any cluster, or a task retry, then
    produces the same trees.
    """
    complete = examples.filter(has_all_features(features))
    target = (F.col(label) - F.expr(baseline)).cast("double")
    count, min_target, max_target = complete.agg(
        F.count("*"), F.min(target), F.max(target)
    ).first()
    max_partitions = math.ceil(count / _MIN_ROWS_PER_TASK)
    min_partitions = math.ceil(count / _MAX_ROWS_PER_TASK)
    num_partitions = max(1, min(_TARGET_TASK_COUNT, max_partitions), min_partitions)
    hashed = complete.select(
        *features,
        label,
        target.alias("_target"),
        (F.lit(1.0) if weight is None else weight).alias("_weight"),
        F.xxhash64(*examples.columns).alias("_position"),
    )
    partitioned = hashed.repartition(num_partitions, "_position").sortWithinPartitions(
        "_position"
    )
    with cached(partitioned.drop("_position")) as cached_df:
        yield TrainingSet(cached_df, count, features, baseline, min_target, max_target)
