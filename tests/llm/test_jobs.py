import zlib
from collections import Counter

import pytest

import corpus_pipeline
from moodwire.llm import jobs, jobs_sql
from moodwire.llm.__main__ import main
from moodwire.llm.tables import CORPUS_SCHEMAS, read_corpus_table
from moodwire.sources.tables import get_table_path
from moodwire.workspace import materialize
from tests.helpers import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, make_corpus_table, documents, prose


def write_corpus(spark, data_dir, **tables: list[tuple]) -> str:
    for name, rows in tables.items():
        make_corpus_table(spark, name, rows).write.parquet(
            get_table_path(str(data_dir), name)
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(
        spark, tmp_path_factory.mktemp("none"), **dict.fromkeys(CORPUS_SCHEMAS, [])
    )


@pytest.mark.parametrize("job", [*jobs.JOBS.values(), corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []


def test_line_dedup_matches_reference_sql(spark, sample_data):
    result_df = jobs.deduplicated_lines(spark, sample_data)
    assert assert_matches_sql(result_df, sample_data, jobs_sql.DEDUPLICATED_LINES_SQL)


def test_cli_writes_all_documents_to_balanced_shards(spark, tiny_data, tmp_path):
    output_path = f"{tmp_path}/shards"
    main(["run", "document_shards", "--data", tiny_data, "--output", output_path])
    shard_rows = spark.read.parquet(output_path).collect()
    docs = read_corpus_table(spark, tiny_data, "documents").collect()
    expected = [
        (d.doc_id, len(d.text.encode()) + 1, zlib.crc32(d.text.encode())) for d in docs
    ]
    assert_rows_equal([row[:3] for row in shard_rows], expected)
    shard_sizes = Counter(row.shard for row in shard_rows)
    assert (
        sorted(shard_sizes) == list(range(8))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )


ITEM = prose(20, "item")
FOOTER = prose(8, "footer")
STORY = prose(3000, "story")
CLEAN_DOCS = [(100 + n, prose(100 + n, n)) for n in range(30)]


def test_pipeline_applies_every_stage(spark, plain_ids, tmp_path):
    rows = [(doc_id, f"{text}\n{FOOTER}") for doc_id, text in CLEAN_DOCS]
    rows += [
        (1, "too short"),
        (2, "spam " * 99),
        (3, None),
        (4, prose(99, "loud").upper()),
    ]
    rows += [
        (5, STORY),
        (6, STORY),
        (7, f"{STORY} edited"),
        (8, f"{prose(500, 'leak')} {ITEM}"),
    ]
    data_dir = write_corpus(spark, tmp_path, documents=rows, benchmark=[(1, ITEM)])

    token_counts_df = (
        corpus_pipeline.run(spark, data_dir).groupBy("doc_id").sum("length")
    )
    assert_rows_equal(
        token_counts_df,
        [(doc_id, len(plain_ids(text))) for doc_id, text in [*CLEAN_DOCS, (5, STORY)]],
    )


@pytest.mark.parametrize(("number", "n_kept"), [(0, 8), (1, 13), (2, 10), (3, 13)])
def test_filter_stages_handle_edge_cases_and_return_documents_schema(
    spark, empty_corpus, number, n_kept
):
    name, stage = corpus_pipeline.STAGES[number]
    result_df = materialize(
        stage(spark, documents(spark, EDGE_CASE_TEXTS), empty_corpus), name
    )
    assert result_df.dtypes == make_corpus_table(spark, "documents", []).dtypes
    assert result_df.count() == n_kept
