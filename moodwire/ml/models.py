"""Base classes for sentiment models. Scoring needs no shuffle and supports streaming input."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.execution import map_concurrently
from moodwire.ml.features import TrainingSet, hashing_tf, scale_terms
from moodwire.ml.labels import to_sentiment_name


class SentimentModel(ABC):
    """A fitted classifier together with its feature weights."""

    @abstractmethod
    def predict(self, df: DataFrame, output: str = "p_positive") -> DataFrame:
        """Add the probability of the positive class. Requires a ``tf`` column."""

    def score_tweets(self, tweets: DataFrame, column: str = "tweet") -> DataFrame:
        """Add ``p_positive`` and ``sentiment`` to the rows with non-null text.

        Pass raw text, since the models are trained on uncleaned text.
        """
        predictions = self.predict(hashing_tf(tweets, column)).drop("tf")
        return predictions.withColumn(
            "sentiment", to_sentiment_name(F.col("p_positive") > 0.5)
        )


class LinearModel(SentimentModel):
    """A model whose log odds are a linear function of the TF-IDF features."""

    buckets: np.ndarray
    idf: np.ndarray
    coefficients: np.ndarray
    intercept: float

    def log_odds(self, df: DataFrame, output: str = "log_odds") -> DataFrame:
        """Add the log odds of the positive class. Requires a ``tf`` column."""
        weighted = scale_terms(df, self.buckets, self.idf * self.coefficients, output)
        dot_product = F.aggregate(
            F.unwrap_udt(output)["values"], F.lit(0.0), lambda acc, x: acc + x
        )
        return weighted.withColumn(output, dot_product + float(self.intercept))

    def predict(self, df: DataFrame, output: str = "p_positive") -> DataFrame:
        return self.log_odds(df, output).withColumn(
            output, 1 / (1 + F.exp(-F.col(output)))
        )

    def weigh_tweets(self, tweets: DataFrame, column: str = "tweet") -> DataFrame:
        """Like `score_tweets`, but add ``log_odds``, which unlike probabilities do not saturate."""
        scored = self.log_odds(hashing_tf(tweets, column)).drop("tf")
        return scored.withColumn("sentiment", to_sentiment_name(F.col("log_odds") > 0))


class Classifier(ABC):
    """An estimator: a model type and its hyperparameters."""

    @property
    @abstractmethod
    def name(self) -> str:
        """The model type and its tuned hyperparameters, as shown on the leaderboard."""

    @abstractmethod
    def fit(self, training: TrainingSet) -> SentimentModel:
        """Fit one model."""

    @classmethod
    def fit_grid(
        cls, estimators: Sequence["Classifier"], training_sets: Sequence[TrainingSet]
    ) -> list[list[SentimentModel]]:
        """Fit every estimator on every training set, returning one list of models per estimator.

        Subclasses override this when the fits can share computation.
        """
        spark = training_sets[0].examples.sparkSession
        return [
            map_concurrently(spark, estimator.fit, training_sets)
            for estimator in estimators
        ]
