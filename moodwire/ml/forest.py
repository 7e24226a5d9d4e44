"""A random forest for sparse term counts.

MLlib's forest densifies each row to one integer per feature, which takes a megabyte for a
fifteen-word post. This implementation trains the same kind of trees (bootstrap samples, random
features per node, Gini impurity) on the nonzero terms only. Each level of all trees takes one
pass over the data, and Spark aggregates the resulting counts into the best split per node.

A split tests whether a post has at least ``min_count`` tokens in a hash bucket, which is
equivalent to a threshold on its TF-IDF feature. Node 1 is the root; posts go from node ``n`` to
``2n + 1`` if they satisfy its split condition and to ``2n`` otherwise.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from moodwire.ml.batches import (
    NO_BUCKET,
    CANDIDATE_SPLIT_COLUMNS,
    TermBatch,
    CandidateSplitCounter,
)
from moodwire.ml.features import TrainingSet, unpack_sparse_vector
from moodwire.ml.models import Classifier, SentimentModel
from moodwire.ml.splits import SEED

# Limit on the (node, bucket) pairs evaluated per level, since they are sent to every task.
MAX_CANDIDATE_SPLITS_PER_LEVEL = 5_000_000

# The gain is the decrease in Gini impurity, up to a factor that is constant within a node.
_BEST_SPLITS_SQL = """
WITH summed AS (
    SELECT /*+ REPARTITION(tree, node) */
           tree, node, bucket, min_count, sum(rows) AS rows, sum(positives) AS positives
    FROM {counts}
    WHERE rows > 0
    GROUP BY tree, node, bucket, min_count
), splits AS (
    SELECT tree, node, bucket, min_count,
           sum(rows) OVER at_least AS rows, sum(positives) OVER at_least AS positives,
           max(rows) OVER whole_node AS node_rows, max(positives) OVER whole_node AS node_positives
    FROM summed
    WINDOW whole_node AS (PARTITION BY tree, node),
           at_least AS (PARTITION BY tree, node, bucket ORDER BY min_count DESC)
), gains AS (
    SELECT try_divide(
               pow(double(positives) * node_rows - double(node_positives) * rows, 2),
               double(rows) * (node_rows - rows)
           ) AS gain, *
    FROM splits
)
SELECT best.* FROM (SELECT max(struct(*)) AS best FROM gains GROUP BY tree, node)
"""


@dataclass(frozen=True, eq=False)
class ForestModel(SentimentModel):
    """A fitted random forest. Each array has one row per tree and one column per node ID."""

    split_bucket: np.ndarray
    min_count: np.ndarray
    positive_share: np.ndarray

    def predict(self, df: DataFrame, output: str = "p_positive") -> DataFrame:
        splits = (self.split_bucket, self.min_count)
        node_probs = self.positive_share

        @F.arrow_udf("double")
        def predict_probability(buckets: pa.Array, counts: pa.Array) -> pa.Array:
            leaves = TermBatch.of(buckets, counts).leaves(*splits)
            return pa.array(
                sum(np.take_along_axis(node_probs, leaves, axis=1)) / len(node_probs)
            )

        return df.withColumn(output, predict_probability(*unpack_sparse_vector("tf")))


@dataclass(frozen=True)
class RandomForest(Classifier):
    """A random forest classifier. Examples need a ``draw`` column to seed bootstrap sampling.

    Each node samples `buckets_per_node` features, by default the square root of the feature count.
    """

    trees: int = 50
    max_depth: int = 5
    buckets_per_node: int | None = None
    bootstrap: bool = True
    seed: int = SEED

    @property
    def name(self) -> str:
        return "RandomForestClassifier[]"

    def fit(self, training: TrainingSet) -> ForestModel:
        features = training.statistics.weighted_buckets
        subset_size = min(
            len(features), self.buckets_per_node or math.ceil(math.sqrt(len(features)))
        )
        if (
            self.trees * 2 ** (self.max_depth - 1) * max(subset_size, 1)
            > MAX_CANDIDATE_SPLITS_PER_LEVEL
        ):
            raise ValueError(
                "too many trials per level: use fewer trees, levels or buckets"
            )

        examples = training.in_full_batches().select(
            "draw", "label", *unpack_sparse_vector("tf")
        )
        rng = np.random.default_rng(self.seed)
        salts = (
            rng.integers(2**64, size=self.trees, dtype=np.uint64)
            if self.bootstrap
            else None
        )
        shape = (self.trees, 2 ** (self.max_depth + 1))
        model = ForestModel(
            np.full(shape, NO_BUCKET), np.full(shape, 0), np.full(shape, 0.5)
        )

        frontier = {tree: [1] for tree in range(self.trees)}
        for _ in range(self.max_depth):
            if not frontier:
                break
            candidates = {
                t: self._draw(t, nodes, features, subset_size)
                for t, nodes in frontier.items()
            }
            counter = CandidateSplitCounter(
                model.split_bucket, model.min_count, candidates, salts
            )
            frontier = defaultdict(list)
            for split in _find_best_splits(examples, counter):
                for child in _apply_split(model, split):
                    frontier[split.tree].append(child)
        return model

    def _draw(
        self, tree: int, nodes: Sequence[int], features: np.ndarray, size: int
    ) -> np.ndarray:
        """Sample a tree's candidate splits, with node IDs in row 0 and their buckets in row 1."""
        sampled_buckets = [
            np.random.default_rng([self.seed, tree, node]).choice(
                features, size, replace=False
            )
            for node in nodes
        ]
        candidates = np.stack(
            [np.repeat(nodes, size), np.concatenate(sampled_buckets)]
        ).astype(np.int32)
        return candidates[:, np.argsort(candidates[1])]


def _find_best_splits(examples: DataFrame, counter: CandidateSplitCounter) -> list[Row]:
    """Return each frontier node's highest-gain split, with its total and matching row counts."""
    schema = ", ".join(f"{name} BIGINT" for name in CANDIDATE_SPLIT_COLUMNS)
    counts = examples.mapInArrow(counter, schema)
    return examples.sparkSession.sql(_BEST_SPLITS_SQL, counts=counts).collect()


def _apply_split(model: ForestModel, split: Row) -> list[int]:
    """Update a node in place, splitting it if the gain is positive. Return its impure children."""
    node_index = (split.tree, split.node)
    model.positive_share[node_index] = split.node_positives / split.node_rows
    if not split.gain:
        return []
    model.split_bucket[node_index], model.min_count[node_index] = (
        split.bucket,
        split.min_count,
    )
    child_probs = {
        2
        * split.node: (split.node_positives - split.positives)
        / (split.node_rows - split.rows),
        2 * split.node + 1: split.positives / split.rows,
    }
    model.positive_share[split.tree, list(child_probs)] = list(child_probs.values())
    return [child for child, prob in child_probs.items() if 0 < prob < 1]
