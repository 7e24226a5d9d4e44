import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from moodwire.llm.cuckoo import CuckooFilter, ShardedCuckooFilter
from moodwire.llm.line_dedup import LineIndex, drop_frequent_lines
from tests.helpers import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, documents

RESULT_COLUMNS = ["doc_id", "text", "n_lines", "n_dropped"]


def brute_force_line_dedup(
    rows: list[tuple], indexed_rows: list[tuple], min_documents: int
) -> list[tuple]:
    def normalize(line: str) -> bytes:
        return line.encode().strip().lower()

    doc_counts = Counter(
        k
        for _, text in set(indexed_rows)
        for k in {*map(normalize, (text or "").split("\n"))}
        if k
    )
    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if doc_counts[normalize(line)] < min_documents
        ]
        results.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return results


def probe_filter(cuckoo_filter: CuckooFilter, keys: list[bytes]):
    return ShardedCuckooFilter(1, {0: cuckoo_filter.to_bytes()}).may_contain(keys)


def test_cuckoo_filter_membership_after_add_and_remove():
    rng = random.Random(0)
    keys = [rng.randbytes(16) for _ in range(50_000)]
    cuckoo_filter = CuckooFilter.holding(keys[:6000])
    assert cuckoo_filter.add(keys[6000:7500])
    cuckoo_filter.remove(keys[:3000])
    assert probe_filter(cuckoo_filter, keys[3000:7500]).all()
    assert probe_filter(cuckoo_filter, keys[:3000] + keys[7500:]).sum() < 15
    assert not cuckoo_filter.add(keys[7500:])


def test_cuckoo_filter_removes_colliding_keys_individually():
    colliding_keys = [bytes(15) + bytes([last_byte]) for last_byte in range(2)]
    cuckoo_filter = CuckooFilter.holding(colliding_keys)
    cuckoo_filter.remove(colliding_keys[:1])
    assert probe_filter(cuckoo_filter, colliding_keys[1:]).all()


def test_drops_only_frequent_lines_from_all_documents(spark, either_join):
    rows = EDGE_CASE_TEXTS + [
        (100 + n, f"own {n}\n\n \tSubscribe NOW\r\nnine times") for n in range(9)
    ]
    rows += [
        (None, "subscribe now\nSUBSCRIBE NOW"),
        (9, "again\n" * 12),
        (10, "subscribe  now"),
    ]
    rows += [(200 + n, "É" if n % 2 else "é") for n in range(12)] + [
        (11, "one row")
    ] * 12
    docs_df = documents(spark, rows).withColumn("n_lines", F.lit("taken"))
    result_df = drop_frequent_lines(docs_df)

    assert_rows_equal(
        result_df.select(RESULT_COLUMNS), brute_force_line_dedup(rows, rows, 10)
    )
    assert_rows_equal(
        result_df.filter("doc_id = 100").select(RESULT_COLUMNS),
        [(100, "own 0\n\nnine times", 4, 1)],
    )
    assert result_df.columns == [*docs_df.columns, "n_dropped"]


def test_deleting_documents_restores_lines_and_writes_only_deltas(spark, tmp_path):
    long_text = "\n".join(f"line {n}" for n in range(300))
    first_batch = [(1, "menu\na"), (2, "menu\nb"), (3, long_text)]
    second_batch = [(2, "menu\nb"), (4, f"b\n{long_text}"), (None, "menu")]
    all_rows = first_batch + second_batch[1:]
    docs_df = documents(spark, all_rows)

    def assert_index_matches(indexed_rows: list[tuple]) -> None:
        result_df = LineIndex(spark, str(tmp_path)).deduplicate(docs_df)
        assert_rows_equal(
            result_df.select(RESULT_COLUMNS),
            brute_force_line_dedup(all_rows, indexed_rows, 2),
        )

    index = LineIndex.create(spark, str(tmp_path), shards=3, min_documents=2)
    index.insert(documents(spark, first_batch))
    index.insert(documents(spark, second_batch))
    assert_index_matches(all_rows)

    # Simulate the files left by a writer that crashed before committing.
    spark.range(1).write.parquet(f"{tmp_path}/v000000003-unfinished/counts")
    index.delete(documents(spark, [(2,), (None,), (99,)]))
    assert_index_matches([first_batch[0], first_batch[2], second_batch[1]])
    (commit_path,) = tmp_path.glob("v000000003-*/commit")
    assert spark.read.parquet(str(commit_path.parent / "counts")).count() == 2

    index.compact()
    index.insert(documents(spark, second_batch))
    assert_index_matches(all_rows)
    count_histogram = Counter(
        row.n_documents for row in index.reference_counts().collect()
    )
    assert count_histogram == {1: 1, 2: 301, 3: 1}


def test_create_index_rejects_non_empty_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        LineIndex.create(spark, str(tmp_path), shards=1)
