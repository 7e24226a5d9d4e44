"""Hamming-distance similarity join for 64-bit fingerprints, based on segment popcounts.

Each fingerprint is embedded as a point whose 32 coordinates are the popcounts of its 2-bit
segments. Flipping a bit changes one coordinate by one, so the Manhattan distance between two points
is a lower bound on the Hamming distance between their fingerprints.

The range join partitions the axes into groups. Points within distance d differ in at most d groups,
so they share a cell in one of the grids that ignore d groups. Within a cell, points are scanned in
order of their coordinate sum, filtered by Manhattan distance, and verified by exact Hamming
distance. There are no false negatives, and each task emits only the edges needed to connect the
matches it found.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations, count
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.llm.components import EDGE_SCHEMA, to_star_edges
from moodwire.llm.workers import Batches, map_batches
from moodwire.operators.joins import skew_aware_join
from moodwire.workspace import materialize

MAX_CELL_POINTS = 4096

_NUM_AXES = 32
_LOW_BITS_MASK = np.uint64(0x5555_5555_5555_5555)
_EQUAL_POPCOUNT_PROBABILITY = 3 / 8
_COMPARISONS_PER_SHUFFLED_ROW = 200
_MAX_BUFFERED_EDGES = 100_000


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_cell_points: int = MAX_CELL_POINTS
) -> DataFrame:
    """Return edges between distinct `fingerprint` values that form the same connected components
    as all pairs within `max_distance` bits. `max_cell_points` limits the work per task and does
    not affect the components."""
    if not 0 <= max_distance < _NUM_AXES:
        raise ValueError(f"max_distance must be from 0 to {_NUM_AXES - 1}")
    grids = choose_grid_masks(fingerprints.count(), max_distance)
    schema = "cell BIGINT, fingerprint BIGINT"
    cells = map_batches(
        fingerprints.select("fingerprint"), partial(_assign_cells, grids), schema
    )
    tiles = (
        _split_oversized_cells(cells, max_cell_points)
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    return map_batches(tiles, partial(_self_join_cells, max_distance), EDGE_SCHEMA)


def embed_fingerprints(fingerprints: np.ndarray) -> np.ndarray:
    """Replace each 2-bit segment with its popcount in unary encoding.

    In this encoding, the Manhattan distance between two points is the popcount of their XOR.
    """
    low = fingerprints & _LOW_BITS_MASK
    high = fingerprints >> 1 & _LOW_BITS_MASK
    return low | high | (low & high) << 1


def choose_grid_masks(n_points: int, max_distance: int) -> list[int]:
    """Return one bitmask per grid, selecting that grid's axes from an embedded point.

    More groups produce more grids with finer cells. Every group count finds the same matches, so
    the one with the lowest expected cost is chosen.
    """

    def cost_per_point(n_groups: int) -> float:
        points_per_cell = n_points * _EQUAL_POPCOUNT_PROBABILITY ** (
            _NUM_AXES * (1 - max_distance / n_groups)
        )
        return comb(n_groups, max_distance) * (
            _COMPARISONS_PER_SHUFFLED_ROW + points_per_cell / 2
        )

    n_groups = min(range(max_distance + 1, _NUM_AXES + 1), key=cost_per_point)
    masks = [
        sum(3 << 2 * axis for axis in range(group, _NUM_AXES, n_groups))
        for group in range(n_groups)
    ]
    return [sum(selected) for selected in combinations(masks, n_groups - max_distance)]


def _assign_cells(grids: Sequence[int], batches: Batches) -> Batches:
    for batch in batches:
        points = embed_fingerprints(batch["fingerprint"].to_numpy().view(np.uint64))
        for mask in map(np.uint64, grids):
            # Set ignored axes to 0b10, which is not a valid unary count, so grids never share a cell ID.
            cells = points & mask | _LOW_BITS_MASK << 1 & ~mask
            yield batch.add_column(0, "cell", pa.array(cells.view(np.int64)))


def _split_oversized_cells(cells: DataFrame, max_points: int) -> DataFrame:
    """Split each oversized cell into blocks and create a new cell for every pair of blocks."""
    block_counts = cells.groupBy("cell").agg(
        F.ceil(2 * F.count("*") / max_points).alias("blocks")
    )
    oversized = materialize(block_counts.filter("blocks > 2"), "crowded-cells")
    n_blocks = F.coalesce("blocks", F.lit(2))
    block = F.pmod(F.xxhash64("fingerprint"), n_blocks)
    other_block = F.col("other")
    tile = F.xxhash64(
        "cell", F.least(block, other_block), F.greatest(block, other_block)
    )
    return (
        skew_aware_join(cells, oversized, "cell", ["fingerprint"], "left")
        .withColumn(
            "other",
            F.explode(F.array_remove(F.sequence(F.lit(0), n_blocks - 1), block)),
        )
        .select(tile.alias("cell"), "fingerprint")
    )


def _self_join_cells(max_distance: int, batches: Batches) -> Batches:
    for cells, fingerprints in _rebatch_by_cell(batches):
        edges = np.empty((2, 0), np.int64)
        for pairs in _find_close_pairs(
            cells, fingerprints.view(np.uint64), max_distance
        ):
            edges = np.hstack([edges, pairs.view(np.int64)])
            if edges.shape[1] > _MAX_BUFFERED_EDGES:
                edges = np.stack(to_star_edges(*edges))
        yield pa.record_batch(list(to_star_edges(*edges)), ["node", "root"])


def _rebatch_by_cell(batches: Batches) -> Iterator[np.ndarray]:
    """Regroup batches sorted by cell into (2, n) arrays so that no cell spans two arrays."""
    remainder = np.empty((2, 0), np.int64)
    for batch in filter(len, batches):
        rows = np.hstack(
            [remainder, np.stack([column.to_numpy() for column in batch.columns])]
        )
        last_cell_start = np.searchsorted(rows[0], rows[0, -1])
        yield rows[:, :last_cell_start]
        remainder = rows[:, last_cell_start:]
    yield remainder


def _find_close_pairs(
    cells: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield matching pairs by comparing sorted points at increasing offsets until none is in range."""
    popcounts = np.bitwise_count(fingerprints).astype(np.int64)
    order = np.lexsort((popcounts, cells))
    cells = cells[order]
    popcounts = popcounts[order]
    fingerprints = fingerprints[order]
    points = embed_fingerprints(fingerprints)
    left = np.arange(len(cells))
    for offset in count(1):
        left = left[left + offset < len(cells)]
        right = left + offset
        left = left[
            (cells[left] == cells[right])
            & (popcounts[right] - popcounts[left] <= max_distance)
        ]
        if not len(left):
            return
        candidates = left[
            np.bitwise_count(points[left] ^ points[left + offset]) <= max_distance
        ]
        pairs = np.stack([fingerprints[candidates], fingerprints[candidates + offset]])
        yield pairs[:, np.bitwise_count(pairs[0] ^ pairs[1]) <= max_distance]
