"""Per-token explanations for a linear model over hashed features."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.functions.text import tokens
from moodwire.ml.features import (
    MIN_DOC_FREQ,
    hash_tokens,
    scale_terms,
    unpack_sparse_vector,
)
from moodwire.ml.models import LinearModel


def compute_token_effects(
    model: LinearModel, tweets: DataFrame, training_posts: DataFrame
) -> DataFrame:
    """Return each token in `tweets` with its ``effect``: the change in log odds per occurrence.

    ``n`` is the token's count in `tweets` and ``training_rows`` its document frequency in
    `training_posts`, which `model` was fitted on. ``coverage`` is ``ignored`` if its bucket was too
    rare to get a weight, ``borrowed`` if the weight comes from hash collisions with other tokens,
    and ``learned`` otherwise.
    """
    token_counts = _count_tokens(tweets, tokens(F.col("tweet")), "n")
    doc_freqs = _count_tokens(
        training_posts, F.array_distinct(tokens(F.col("text"))), "training_rows"
    )
    token_stats = token_counts.join(doc_freqs, "token", "left").fillna(
        {"training_rows": 0}
    )

    hashed = hash_tokens(token_stats.withColumn("tokens", F.array("token")))
    weighted = scale_terms(
        hashed, model.buckets, model.idf * model.coefficients, "effect"
    )
    flagged = scale_terms(
        weighted, model.buckets, np.ones(len(model.buckets)), "has_weight"
    )
    coverage = (
        F.when(_get_single_value("has_weight") == 0, "ignored")
        .when(F.col("training_rows") < MIN_DOC_FREQ, "borrowed")
        .otherwise("learned")
    )
    effect = _get_single_value("effect").alias("effect")
    return flagged.select(
        "token", "n", "training_rows", coverage.alias("coverage"), effect
    )


def _count_tokens(df: DataFrame, token_array: Column, count_col: str) -> DataFrame:
    exploded = df.select(F.explode(token_array).alias("token"))
    return exploded.groupBy("token").agg(F.count("*").alias(count_col))


def _get_single_value(vector_col: str) -> Column:
    _, values = unpack_sparse_vector(vector_col)
    return values[0]
