"""NumPy operations that tasks apply to one Arrow batch of hashed posts.

This module is pickled by value with the tasks that use it, so executors do not need the package
installed. It must therefore not import anything from the package.
"""

import math
import sys
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

NO_BUCKET = -1
CANDIDATE_SPLIT_COLUMNS = ["tree", "node", "bucket", "min_count", "rows", "positives"]

# Poisson(1) CDF: the probability that a bootstrap sample contains a row at most 0, 1, 2, ... times.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)])


@dataclass(frozen=True)
class TermBatch:
    """Non-zero term counts of `posts` posts in sparse COO format: post index, bucket and count."""

    posts: int
    post: np.ndarray
    bucket: np.ndarray
    count: np.ndarray

    @classmethod
    def of(cls, buckets: pa.ListArray, counts: pa.ListArray) -> "TermBatch":
        post_idx = np.repeat(
            np.arange(len(buckets)), buckets.value_lengths().to_numpy()
        )
        return cls(
            len(buckets),
            post_idx,
            buckets.flatten().to_numpy(),
            counts.flatten().to_numpy(),
        )

    def take(self, indices: np.ndarray) -> "TermBatch":
        return TermBatch(
            self.posts, self.post[indices], self.bucket[indices], self.count[indices]
        )

    def as_vectors(self, buckets: np.ndarray, factors: np.ndarray) -> pa.StructArray:
        """Build sparse MLlib vectors over the sorted `buckets`, with counts scaled by `factors`."""
        selected = self.take(np.isin(self.bucket, buckets))
        feature_idx = np.searchsorted(buckets, selected.bucket).astype(np.int32)
        offsets = np.searchsorted(selected.post, np.arange(self.posts + 1)).astype(
            np.int32
        )
        vectors = {
            "type": np.zeros(self.posts, dtype=np.int8),
            "size": np.full(self.posts, len(buckets), dtype=np.int32),
            "indices": pa.ListArray.from_arrays(offsets, feature_idx),
            "values": pa.ListArray.from_arrays(
                offsets, selected.count * factors[feature_idx]
            ),
        }
        return pa.record_batch(vectors).to_struct_array()

    def leaves(self, split_bucket: np.ndarray, min_count: np.ndarray) -> np.ndarray:
        """Return the id of the leaf node that each post reaches in each tree."""
        used_buckets = np.unique(split_bucket)
        selected = self.take(np.isin(self.bucket, used_buckets))
        counts = np.zeros((len(used_buckets), self.posts), dtype=np.int32)
        counts[np.searchsorted(used_buckets, selected.bucket), selected.post] = (
            selected.count
        )

        # Leaves self-loop via an unreachable threshold, so all posts take the same number of steps.
        is_split = split_bucket != NO_BUCKET
        node_ids = np.arange(split_bucket.shape[1])
        max_depth = int((node_ids * is_split).max()).bit_length()
        trees = zip(
            np.searchsorted(used_buckets, split_bucket) * self.posts,
            np.where(is_split, min_count, np.iinfo(np.int32).max).astype(np.int32),
            np.where(is_split, 2 * node_ids, node_ids),
        )
        post_idx = np.arange(self.posts)
        leaf_ids = np.ones((len(split_bucket), self.posts), dtype=np.int64)
        for node, (count_offsets, thresholds, left_child) in zip(leaf_ids, trees):
            for _ in range(max_depth):
                goes_right = (
                    counts.take(count_offsets[node] + post_idx) >= thresholds[node]
                )
                node[:] = left_child[node] + goes_right
        return leaf_ids


@dataclass(frozen=True)
class CandidateSplitCounter:
    """Maps batches of row seeds, labels, buckets and counts to `CANDIDATE_SPLIT_COLUMNS` rows.

    A post emits one row for each of its terms that is a split candidate at its node, weighted by
    the post's count in the tree's bootstrap sample. Node totals are emitted under `NO_BUCKET`.
    Spark then sums the rows.
    """

    split_bucket: np.ndarray
    min_count: np.ndarray
    trials: Mapping[int, np.ndarray]
    """Candidate splits per tree: a row of node ids and a row of their candidate buckets."""
    salts: np.ndarray | None
    """Bootstrap sampling salt per tree. If None, every tree sees every post exactly once."""

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = zip(
                *(np.broadcast_arrays(*part) for part in self._parts(*batch.columns))
            )
            arrays = [np.concatenate(column).astype(np.int64) for column in columns]
            yield pa.record_batch(arrays, CANDIDATE_SPLIT_COLUMNS)

    def _parts(
        self, row_seeds: pa.Array, labels: pa.Array, *tf: pa.ListArray
    ) -> Iterator[tuple]:
        unsorted_terms = TermBatch.of(*tf)
        terms = unsorted_terms.take(np.argsort(unsorted_terms.bucket))
        leaf_ids = terms.leaves(self.split_bucket, self.min_count)
        for tree, (candidate_nodes, candidate_buckets) in self.trials.items():
            node = leaf_ids[tree]
            weights = np.ones(terms.posts)
            if self.salts is not None:
                weights = _compute_bootstrap_weights(
                    row_seeds.to_numpy(), self.salts[tree]
                )
            positives = weights * labels.to_numpy()
            totals = np.bincount(node, weights), np.bincount(node, positives)
            yield tree, np.arange(node.max() + 1), NO_BUCKET, 0, *totals

            candidate_idx, term_idx = _find_matching_indices(
                candidate_buckets, terms.bucket
            )
            matched = terms.take(
                term_idx[node[terms.post[term_idx]] == candidate_nodes[candidate_idx]]
            )
            post_idx = matched.post
            yield tree, node[post_idx], matched.bucket, matched.count, weights[
                post_idx
            ], positives[post_idx]


def _compute_bootstrap_weights(row_seeds: np.ndarray, salt: np.uint64) -> np.ndarray:
    """Return each row's Poisson(1) bootstrap weight, determined by its seed and the salt."""
    # The finalizer of the SplitMix64 generator.
    mixed = row_seeds.view(np.uint64) + salt
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return np.searchsorted(_POISSON_CDF, mixed / 2.0**64)


def _find_matching_indices(
    keys: np.ndarray, sorted_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs ``i``, ``j`` for which ``keys[i] == sorted_values[j]``."""
    starts = np.searchsorted(sorted_values, keys, side="left")
    match_counts = np.searchsorted(sorted_values, keys, side="right") - starts
    i = np.repeat(np.arange(len(keys)), match_counts)
    return i, np.arange(len(i)) + (starts + match_counts - np.cumsum(match_counts))[i]
