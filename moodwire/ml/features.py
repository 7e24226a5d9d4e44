"""Hashed TF-IDF features.

An *example* is a row with a ``label`` of 0 or 1 and its hashed term counts ``tf``. Hashing fixes
the number of features, so the fitted state is a few arrays of at most `NUM_BUCKETS` values,
regardless of the number of examples.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.ml import Estimator, Pipeline
from pyspark.ml.feature import (
    IDF,
    ElementwiseProduct,
    HashingTF,
    StringIndexer,
    Tokenizer,
)
from pyspark.ml.linalg import SparseVector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.functions.text import tokens
from moodwire.ml.labels import to_class_label

NUM_BUCKETS = 2**18
MIN_DOC_FREQ = 5

_ARROW_BATCH_ROWS = 10_000


def tokenize(df: DataFrame, input_col: str = "text") -> DataFrame:
    """Add a ``tokens`` column by tokenizing the raw text."""
    return df.withColumn("tokens", tokens(F.col(input_col)))


def hashing_tf(df: DataFrame, input_col: str = "text") -> DataFrame:
    """Add ``tf``, the sparse vector of token counts per bucket. Rows with null text are dropped."""
    return hash_tokens(tokenize(df.filter(F.col(input_col).isNotNull()), input_col))


def hash_tokens(df: DataFrame) -> DataFrame:
    """Replace ``tokens`` with the hashed term frequency vector ``tf``."""
    hasher = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=NUM_BUCKETS)
    return hasher.transform(df).drop("tokens")


def to_labeled_examples(posts: DataFrame) -> DataFrame:
    """Add ``tf`` and ``label`` to posts with a ``text`` and a ``target``."""
    return hashing_tf(posts).withColumn("label", to_class_label(F.col("target")))


def unpack_sparse_vector(vector_col: str) -> tuple[Column, Column]:
    """Return a sparse vector's stored entries as a ``bucket`` array and a ``value`` array."""
    vector_struct = F.unwrap_udt(vector_col)
    return vector_struct["indices"].alias("bucket"), vector_struct["values"].alias(
        "value"
    )


def get_vector_entries(vector_col: str) -> Column:
    """Return a sparse vector's stored entries as an array of (``bucket``, ``value``) structs."""
    return F.arrays_zip(*unpack_sparse_vector(vector_col))


def scale_terms(
    df: DataFrame, buckets: np.ndarray, factors: np.ndarray, output_col: str
) -> DataFrame:
    """Add `output_col`: ``tf`` with each of `buckets` scaled by its factor and the rest zeroed."""
    scaling_vec = SparseVector(NUM_BUCKETS, buckets, factors)
    return ElementwiseProduct(
        scalingVec=scaling_vec, inputCol="tf", outputCol=output_col
    ).transform(df)


@dataclass(frozen=True, eq=False)
class TermStatistics:
    """Sufficient statistics for IDF weights and naive Bayes.

    They are additive over disjoint sets of examples, so one pass covers all cross-validation folds.
    """

    class_sizes: np.ndarray
    """Number of examples per class."""
    doc_freq: np.ndarray
    """Number of examples with at least one token in each bucket."""
    term_counts: np.ndarray
    """Token counts per class and bucket."""

    def __add__(self, other: "TermStatistics") -> "TermStatistics":
        return TermStatistics(
            self.class_sizes + other.class_sizes,
            self.doc_freq + other.doc_freq,
            self.term_counts + other.term_counts,
        )

    @property
    def idf(self) -> np.ndarray:
        """Inverse document frequency per bucket; 0 if in fewer than `MIN_DOC_FREQ` examples."""
        weights = np.log((self.class_sizes.sum() + 1) / (self.doc_freq + 1))
        return np.where(self.doc_freq >= MIN_DOC_FREQ, weights, 0.0)

    @property
    def frequent_buckets(self) -> np.ndarray:
        """Buckets that occur in at least `MIN_DOC_FREQ` examples, in ascending order."""
        return np.flatnonzero(self.doc_freq >= MIN_DOC_FREQ).astype(np.int32)

    @property
    def weighted_buckets(self) -> np.ndarray:
        """Buckets with a non-zero IDF weight, in ascending order."""
        return np.flatnonzero(self.idf).astype(np.int32)

    @property
    def has_both_classes(self) -> bool:
        return bool(self.class_sizes.all())

    def tfidf(self, df: DataFrame) -> DataFrame:
        """Add ``features``, the TF-IDF vector, to any DataFrame with a ``tf`` column."""
        buckets = self.weighted_buckets
        return scale_terms(df, buckets, self.idf[buckets], "features")


@dataclass(frozen=True, eq=False)
class TrainingSet:
    """Examples with their term statistics, which are computed once and shared by all models.

    Logistic regression and the random forest rescan the examples, so checkpoint them first.
    """

    examples: DataFrame
    statistics: TermStatistics

    @classmethod
    def of(cls, examples: DataFrame) -> "TrainingSet":
        return cls(examples, compute_term_statistics(examples))

    @property
    def size(self) -> int:
        return int(self.statistics.class_sizes.sum())

    def in_full_batches(self) -> DataFrame:
        """Coalesce the examples to at most one partition per Arrow batch, for NumPy operations."""
        return self.examples.coalesce(1 + self.size // _ARROW_BATCH_ROWS)


def compute_term_statistics(examples: DataFrame) -> TermStatistics:
    """Compute term statistics over all `examples`."""
    return compute_fold_statistics(examples.withColumn("fold", F.lit(0)), folds=1)[0]


def compute_fold_statistics(examples: DataFrame, folds: int) -> list[TermStatistics]:
    """Compute term statistics for each ``fold`` in a single aggregation grouped by bucket."""
    # Add one token per example to a sentinel bucket past the last; its counts are the class sizes.
    sentinel = F.struct(F.lit(NUM_BUCKETS).alias("bucket"), F.lit(1.0).alias("value"))
    with_sentinel = F.array_append(
        F.coalesce(get_vector_entries("tf"), F.array()), sentinel
    )
    entries = examples.select(
        "fold", F.col("label").cast("int"), F.inline(with_sentinel)
    )

    def build_aggregates(fold: int) -> list[Column]:
        in_fold = F.col("fold") == fold
        count = F.col("value").cast("bigint")
        class_counts = [
            F.when(in_fold & (F.col("label") == label), count) for label in (0, 1)
        ]
        return [
            F.count_if(in_fold),
            *(F.zeroifnull(F.sum(counts)) for counts in class_counts),
        ]

    # Most counts have one digit, so they are collected as text: two bytes each instead of eight.
    counts_text = F.concat_ws(
        " ", *(agg for fold in range(folds) for agg in build_aggregates(fold))
    )
    buckets, count_strings = (
        entries.groupBy("bucket").agg(counts_text.alias("counts")).toArrow().columns
    )
    flat_counts = (
        pc.list_flatten(pc.split_pattern(count_strings, " ")).cast("int64").to_numpy()
    )

    fold_counts = np.zeros((folds, 3, NUM_BUCKETS + 1), dtype=np.int64)
    fold_counts[:, :, buckets.to_numpy()] = flat_counts.reshape(-1, folds, 3).transpose(
        1, 2, 0
    )
    return [
        TermStatistics(fold[1:, -1], fold[0, :-1], fold[1:, :-1])
        for fold in fold_counts
    ]


def build_feature_pipeline(classifier: Estimator | None = None) -> Pipeline:
    """Build an MLlib pipeline with the same features and labels, for trying other classifiers."""
    stages = [
        Tokenizer(inputCol="text", outputCol="tokens"),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=NUM_BUCKETS),
        IDF(inputCol="tf", outputCol="features", minDocFreq=MIN_DOC_FREQ),
        StringIndexer(
            inputCol="target", outputCol="label", stringOrderType="alphabetAsc"
        ),
    ]
    return Pipeline(stages=[*stages, classifier] if classifier else stages)
