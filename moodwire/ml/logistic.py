"""Elastic-net logistic regression on standardized TF-IDF features, fitted by MLlib."""

import math
from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.ml import classification
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.execution import cached, map_concurrently
from moodwire.ml.batches import TermBatch
from moodwire.ml.features import TrainingSet, unpack_sparse_vector
from moodwire.ml.models import Classifier, LinearModel

INTERCEPT_BUCKET = -1


@dataclass(frozen=True, eq=False)
class LogisticModel(LinearModel):
    """`coefficients` apply to unscaled features. `objectives` holds the loss per iteration."""

    buckets: np.ndarray
    idf: np.ndarray
    coefficients: np.ndarray
    intercept: float
    objectives: np.ndarray

    def parameters(self, spark: SparkSession) -> DataFrame:
        """Return one coefficient row per bucket, plus the intercept under `INTERCEPT_BUCKET`."""
        columns = {
            "bucket": pa.array(np.append(INTERCEPT_BUCKET, self.buckets), pa.int32()),
            "coefficient": np.append(self.intercept, self.coefficients),
        }
        return spark.createDataFrame(pa.table(columns))


@dataclass(frozen=True)
class LogisticRegression(Classifier):
    """Elastic-net classifier with regularization strength `penalty` and L1 ratio `l1_share`.

    An optimizer step takes under a microsecond per row, so overhead would dominate tasks with
    fewer than `rows_per_task` rows. Partitioning only affects the order in which gradients are
    summed: fits on the same rows agree to about nine decimal places.
    """

    penalty: float = 0.01
    l1_share: float = 0.1
    max_iterations: int = 10
    tolerance: float = 1e-6
    rows_per_task: int = 100_000

    @property
    def name(self) -> str:
        return f"LogisticRegression[{self.penalty}, {self.l1_share}]"

    def fit(self, training: TrainingSet) -> LogisticModel:
        return self.fit_grid([self], [training])[0][0]

    @classmethod
    def fit_grid(
        cls,
        estimators: Sequence["LogisticRegression"],
        training_sets: Sequence[TrainingSet],
    ) -> list[list[LogisticModel]]:
        """Fit every estimator on every training set, reusing each set's cached features.

        Small fits run concurrently to use idle cores. Large fits run sequentially, because
        each one caches its own copy of the features.
        """
        spark = training_sets[0].examples.sparkSession
        num_tasks = max(
            (e.tasks_for(t) for e in estimators for t in training_sets), default=1
        )
        with ExitStack() as stack:
            caches = [
                cached(_build_compact_features(training, num_tasks))
                for training in training_sets
            ]
            feature_dfs = list(map(stack.enter_context, caches))
            map_concurrently(spark, DataFrame.count, feature_dfs)
            inputs = list(zip(training_sets, feature_dfs))
            models = map_concurrently(
                spark,
                lambda job: job[0]._optimize(*job[1]),
                list(product(estimators, inputs)),
                parallelism=math.ceil(
                    2 * spark.sparkContext.defaultParallelism / num_tasks
                ),
            )
        return [models[i : i + len(inputs)] for i in range(0, len(models), len(inputs))]

    def tasks_for(self, training: TrainingSet) -> int:
        """Return the maximum number of tasks per optimizer step."""
        return 1 + training.size // self.rows_per_task

    def _optimize(self, training: TrainingSet, features: DataFrame) -> LogisticModel:
        statistics = training.statistics
        buckets = statistics.frequent_buckets
        idf = statistics.idf[buckets]
        if not statistics.has_both_classes or not idf.any():
            intercept, log_loss = _fit_intercept(statistics.class_sizes)
            return LogisticModel(
                buckets, idf, np.zeros_like(idf), intercept, np.array([log_loss])
            )

        mllib_model = classification.LogisticRegression(
            regParam=self.penalty,
            elasticNetParam=self.l1_share,
            maxIter=self.max_iterations,
            tol=self.tolerance,
            # Use a treeAggregate depth at which no task sums more than about 100 gradients.
            aggregationDepth=max(2, math.ceil(math.log(self.tasks_for(training), 100))),
        ).fit(features)
        objectives = np.array(mllib_model.summary.objectiveHistory)
        return LogisticModel(
            buckets,
            idf,
            mllib_model.coefficients.toArray(),
            mllib_model.intercept,
            objectives,
        )


def _build_compact_features(training: TrainingSet, num_partitions: int) -> DataFrame:
    """Return ``label`` and a TF-IDF ``features`` vector restricted to the frequent buckets.

    The other buckets are always 0, but would add the same cost to every optimizer step.
    """
    frequent_buckets = training.statistics.frequent_buckets
    idf = training.statistics.idf[frequent_buckets]

    @F.arrow_udf(VectorUDT())
    def to_tfidf_vectors(buckets: pa.Array, counts: pa.Array) -> pa.Array:
        return TermBatch.of(buckets, counts).as_vectors(frequent_buckets, idf)

    features = to_tfidf_vectors(*unpack_sparse_vector("tf")).alias("features")
    return training.examples.coalesce(num_partitions).select("label", features)


def _fit_intercept(class_sizes: np.ndarray) -> tuple[float, float]:
    """Return an intercept-only model's intercept and log loss. An empty class counts as 0.5."""
    sizes = np.maximum(class_sizes, 0.5)
    priors = sizes / sizes.sum()
    return float(np.log(sizes[1] / sizes[0])), float(-priors @ np.log(priors))
