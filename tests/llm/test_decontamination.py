import random

import regex

from moodwire.llm.decontamination import (
    find_benchmark_matches,
    build_contamination_report,
    drop_contaminated,
)
from moodwire.llm.screening import bloom_prefilter
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus_table,
    documents,
    prose,
    with_conflicting_columns,
)


def benchmark(spark, items: list[tuple]):
    return with_conflicting_columns(make_corpus_table(spark, "benchmark", items))


def brute_force_matches(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    def tokenize(text: str | None) -> list[str]:
        return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())

    def make_shingles(words: list[str], width: int) -> set[tuple]:
        return set(zip(*(words[offset:] for offset in range(width))))

    matches = []
    for doc_id, text in set(rows):
        doc_shingles = set().union(
            *(make_shingles(tokenize(text), width) for width in range(1, 6))
        )
        for item_id, item in set(items):
            item_shingles = make_shingles(tokenize(item), min(5, len(tokenize(item))))
            if item_shingles and 5 * len(item_shingles & doc_shingles) >= 4 * len(
                item_shingles
            ):
                matches.append(
                    (
                        doc_id,
                        item_id,
                        len(item_shingles & doc_shingles) / len(item_shingles),
                    )
                )
    return matches


def test_search_matches_brute_force_across_item_sizes(spark, either_join):
    rng = random.Random(0)
    sizes = [3, 4, 5, 6, 9, 14, 14, 21, 36, 37, 70, 200, 900]
    items = [(n, prose(size, f"item {n}")) for n, size in enumerate(sizes * 2)]
    rows = list(EDGE_CASE_TEXTS)
    for doc_id in range(100, 400):
        words = rng.choice(items)[1].split()
        excerpt = " ".join(words[round(len(words) * rng.uniform(0, 0.3)) :])
        rows.append((doc_id, f"{prose(rng.choice([0, 30, 1500]), doc_id)} {excerpt}"))
    rows.append((9, "\n".join(text for _, text in items)))
    items += [
        (None, items[7][1]),
        items[8],
        (50, None),
        (51, ""),
        (52, "?!"),
        (53, "école"),
    ]

    matches_df = find_benchmark_matches(documents(spark, rows), benchmark(spark, items))
    expected = brute_force_matches(rows, items)
    assert 100 < len(expected) < 300
    assert_rows_equal(
        matches_df.select("document.id", "item.id", "containment"), expected
    )


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df = bloom_prefilter(
        spark.range(300_000), spark.range(0, 300_000, 10), "id"
    )
    true_positives, false_positives = candidates_df.selectExpr(
        "count_if(id % 10 = 0)", "count_if(id % 10 > 0)"
    ).first()
    assert true_positives == 30_000 and false_positives < 30


BENCHMARK_ITEM = (
    "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
)
PARTIAL_OVERLAP_TEXT = BENCHMARK_ITEM.removesuffix(" thirteen fourteen")
CONTAMINATED_DOCS = [
    (20, f"Intro.\n{BENCHMARK_ITEM.upper().replace(' ', ', ')}!"),
    *[(None, PARTIAL_OVERLAP_TEXT)] * 2,
]
CLEAN_DOCS = [*EDGE_CASE_TEXTS, (21, PARTIAL_OVERLAP_TEXT.removesuffix(" twelve"))]


def test_contamination_report_covers_every_input_row(spark):
    benchmark_df = benchmark(spark, [(2, BENCHMARK_ITEM), (1, BENCHMARK_ITEM)])
    expected = [(20, True, 2, 1.0, 1), *[(None, True, 2, 0.8, 1)] * 2]
    expected += [(doc_id, False, 0, 0.0, None) for doc_id, _ in CLEAN_DOCS]
    assert_rows_equal(
        build_contamination_report(
            documents(spark, CONTAMINATED_DOCS + CLEAN_DOCS), benchmark_df
        ),
        expected,
    )


def test_drop_contaminated_preserves_clean_rows_and_all_columns(spark):
    docs_df = documents(spark, CONTAMINATED_DOCS + CLEAN_DOCS)
    assert_rows_equal(
        drop_contaminated(docs_df, benchmark(spark, [(1, BENCHMARK_ITEM)])),
        documents(spark, CLEAN_DOCS),
    )
    assert_rows_equal(drop_contaminated(docs_df, benchmark(spark, [])), docs_df)
