"""Multinomial naive Bayes on TF-IDF features, producing the same parameters as MLlib."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from moodwire.ml.features import NUM_BUCKETS, TrainingSet
from moodwire.ml.labels import POLARITIES
from moodwire.ml.models import Classifier, LinearModel


@dataclass(frozen=True, eq=False)
class NaiveBayesModel(LinearModel):
    """`log_prior` is indexed by class, and `log_likelihood` by class and bucket."""

    buckets: np.ndarray
    idf: np.ndarray
    log_prior: np.ndarray
    log_likelihood: np.ndarray

    @property
    def coefficients(self) -> np.ndarray:
        return self.log_likelihood[1] - self.log_likelihood[0]

    @property
    def intercept(self) -> float:
        return self.log_prior[1] - self.log_prior[0]

    def parameters(self, spark: SparkSession) -> DataFrame:
        """Return the model parameters, one row per polarity and bucket."""
        num_features = len(self.buckets)
        columns = {
            "polarity": pa.array(np.repeat(POLARITIES, num_features), pa.int32()),
            "bucket": pa.array(np.tile(self.buckets, 2), pa.int32()),
            "log_prior": np.repeat(self.log_prior, num_features),
            "log_likelihood": self.log_likelihood.ravel(),
        }
        return spark.createDataFrame(pa.table(columns))


@dataclass(frozen=True)
class NaiveBayes(Classifier):
    """A naive Bayes classifier, fitted from term statistics with no extra pass over the data."""

    smoothing: float = 1.0

    @property
    def name(self) -> str:
        return f"NaiveBayes[{self.smoothing}]"

    def fit(self, training: TrainingSet) -> NaiveBayesModel:
        statistics = training.statistics
        buckets = statistics.frequent_buckets
        idf = statistics.idf[buckets]
        weights = statistics.term_counts[:, buckets] * idf
        class_totals = weights.sum(axis=1, keepdims=True) + NUM_BUCKETS * self.smoothing
        class_sizes = statistics.class_sizes + self.smoothing
        return NaiveBayesModel(
            buckets,
            idf,
            log_prior=np.log(class_sizes / class_sizes.sum()),
            log_likelihood=np.log((weights + self.smoothing) / class_totals),
        )
