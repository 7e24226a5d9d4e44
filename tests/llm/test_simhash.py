import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from moodwire.llm.components import connected_components
from moodwire.llm.hamming_join import (
    embed_fingerprints,
    choose_grid_masks,
    find_spanning_edges,
)
from moodwire.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)
from moodwire.sources.tables import create_small_dataframe
from tests.helpers import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose


def to_signed64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def flip_random_bits(
    value: int, n_flips: int, rng: random.Random, among: int = 64
) -> int:
    return to_signed64(
        value ^ sum(1 << bit for bit in rng.sample(range(among), n_flips))
    )


def reference_simhash(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
    )
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return to_signed64(
        sum(1 << bit for bit, n in enumerate(bit_counts) if 2 * n > len(hashes))
    )


def brute_force_groups(values: set[int], max_distance: int = 4) -> dict[int, set[int]]:
    groups = {value: {value} for value in values}
    for left, right in combinations(values, 2):
        if (
            groups[left] is not groups[right]
            and hamming_distance(left, right) <= max_distance
        ):
            groups[left] |= groups[right]
            groups.update(dict.fromkeys(groups[right], groups[left]))
    return groups


def test_simhash_matches_reference_implementation():
    for text in [text or "" for _, text in EDGE_CASE_TEXTS] + [
        "a b c d e",
        "A b c d a b c d a",
    ]:
        assert simhash(text.encode()) == reference_simhash(text)


@pytest.mark.parametrize("n_points", [10, 10**6, 10**8, 10**11])
def test_similar_fingerprints_share_grid_cell_for_any_corpus_size(n_points):
    rng = random.Random(n_points)
    masks = choose_grid_masks(n_points, 4)
    for _ in range(500):
        original = to_signed64(rng.getrandbits(64))
        perturbed = flip_random_bits(original, 4, rng)
        points = embed_fingerprints(
            np.array([original, perturbed]).view(np.uint64)
        ).tolist()
        counts = [
            [(v >> shift & 3).bit_count() for shift in range(0, 64, 2)]
            for v in (original, perturbed)
        ]
        assert hamming_distance(*points) == np.abs(np.subtract(*counts)).sum() <= 4
        assert any(points[0] & mask == points[1] & mask for mask in masks)


@pytest.mark.parametrize(
    ("max_distance", "max_cell_points"), [(4, 4096), (4, 40), (1, 4096)]
)
def test_spanning_edges_give_same_components_as_all_pairs(
    spark, settings, max_distance, max_cell_points
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "150"})
    rng = random.Random(3)
    centres = [to_signed64(rng.getrandbits(64)) for _ in range(60)] + [0, -1]
    values = {
        flip_random_bits(c, rng.randrange(6), rng) for c in centres for _ in range(6)
    }
    values |= {
        flip_random_bits(centres[0], rng.randrange(7), rng, among=16)
        for _ in range(500)
    }
    df = create_small_dataframe(
        spark, [(value,) for value in values], "fingerprint LONG"
    ).coalesce(2)

    roots = connected_components(find_spanning_edges(df, max_distance, max_cell_points))
    groups = brute_force_groups(values, max_distance)
    assert_rows_equal(
        roots, [(v, min(group)) for v, group in groups.items() if v != min(group)]
    )


def test_connected_components_merges_chain_and_star_across_partitions(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    chain = random.Random(0).sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((999, n) for n in range(500, 600)),
        (700, 700),
        (999, 500),
    ]
    random.Random(1).shuffle(edges)
    roots = connected_components(
        create_small_dataframe(spark, edges, "a LONG, b LONG"), links_per_task=50
    )
    expected = [(n, 0) for n in range(1, 150)] + [
        (n, 500) for n in [*range(501, 600), 999]
    ]
    assert_rows_equal(roots, expected)


@pytest.fixture(scope="module")
def rows_and_keepers() -> list[tuple[tuple, tuple]]:
    original = prose(2000, "original")
    rows = EDGE_CASE_TEXTS + [(50 - n, f"{original} edit{n}") for n in range(5)]
    rows += [
        (None, original.upper()),
        *((100 + n, "a flood of copies") for n in range(40)),
    ]
    fingerprints = {row: reference_simhash(row[1] or "") for row in rows}
    groups = brute_force_groups(set(fingerprints.values()))

    def get_canonical_row(row: tuple) -> tuple:
        members = (
            other for other in rows if fingerprints[other] in groups[fingerprints[row]]
        )
        return min(members, key=lambda member: (member[0] is None, member[0]))

    return [(row, get_canonical_row(row)) for row in rows]


def test_near_duplicate_groups_match_brute_force(
    spark, without_broadcasts, rows_and_keepers
):
    groups = find_near_duplicate_groups(
        documents(spark, [row for row, _ in rows_and_keepers])
    )
    expected = [(row[0], canonical[0]) for row, canonical in rows_and_keepers]
    assert {(3, 1), (50, 46), (None, 46), (139, 100)} <= set(expected)
    assert_rows_equal(groups.select("document.id", "keeper.id"), expected)


def test_drop_near_duplicates_keeps_one_row_per_group(spark, rows_and_keepers):
    deduplicated_df = drop_near_duplicates(
        documents(spark, [row for row, _ in rows_and_keepers])
    )
    assert_rows_equal(
        deduplicated_df,
        documents(spark, {canonical for _, canonical in rows_and_keepers}),
    )
