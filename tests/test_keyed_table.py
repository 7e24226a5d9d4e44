import pytest

from moodwire.plans import case_reports, case_reports_sql
from moodwire.sources.keyed_table import MAX_ACTIVE_FOLDERS, KeyedTable
from tests.helpers import assert_matches_sql, assert_rows_equal

SCHEMA = "id INT, value STRING"


def test_upsert_replaces_all_rows_per_key_including_null_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    assert table.is_empty() and table.read().count() == 0

    table.upsert(
        spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], SCHEMA)
    )
    table.upsert(spark.createDataFrame([(1, None), (None, "e"), (3, "f")], SCHEMA))
    table.upsert(spark.createDataFrame([], SCHEMA))
    assert_rows_equal(table.read(), [(1, None), (2, "c"), (3, "f"), (None, "e")])


def test_small_upserts_are_compacted_without_rewriting_large_table(spark, tmp_path):
    def make_batch(ids: range, value: str):
        ids_df = spark.range(ids.start, ids.stop, numPartitions=1)
        return ids_df.selectExpr("int(id) AS id", f"'{value}' AS value")

    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    table.upsert(make_batch(range(100_000), "old"))
    table.upsert(make_batch(range(1), "new"))
    assert spark.read.parquet(f"{tmp_path}/batches-2-2").count() == 1
    for batch in range(50):
        table.upsert(make_batch(range(batch % 20, batch % 20 + 1), f"{batch}"))
        assert len(list(tmp_path.iterdir())) <= 2 * MAX_ACTIVE_FOLDERS + 1

    assert (tmp_path / "batches-1-1").exists() and len(
        list(tmp_path.glob("batches-1-*"))
    ) == 1
    assert_rows_equal(
        table.read().filter("value != 'old'"), [(n % 20, f"{n}") for n in range(30, 50)]
    )
    assert table.read().count() == 100_000


def test_previous_run_folders_are_listed_as_superseded_but_not_deleted(spark, tmp_path):
    single_row_df = spark.range(1, numPartitions=1).selectExpr(
        "int(id) AS id", "'a' AS value"
    )
    KeyedTable(spark, str(tmp_path), SCHEMA, ["id"]).upsert(single_row_df)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    for _ in range(2 * MAX_ACTIVE_FOLDERS):
        table.upsert(single_row_df)
    assert not (tmp_path / "batches-2-2").exists()
    assert f"file:{tmp_path}/batches-1-1" in table.superseded_folders()
    assert_rows_equal(table.read(), [(0, "a")])


def test_uncommitted_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    table.upsert(spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA))
    # Simulate a writer that crashed before writing its _SUCCESS marker.
    spark.createDataFrame([(1, "half")], SCHEMA).write.parquet(
        f"{tmp_path}/batches-2-2"
    )
    (tmp_path / "batches-2-2" / "_SUCCESS").unlink()
    assert_rows_equal(table.read(), [(1, "a"), (2, "b")])
    assert table.superseded_folders() == []

    table.upsert(spark.createDataFrame([(2, "c")], SCHEMA))
    assert_rows_equal(table.read(), [(1, "a"), (2, "c")])


def test_late_arriving_row_does_not_overwrite_newer_row(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"], recency=["value"])
    for batch in (
        [(1, "2020-04-02"), (2, None)],
        [(1, "2020-04-01"), (1, None), (2, "2020")],
    ):
        table.upsert(spark.createDataFrame(batch, SCHEMA))
    assert_rows_equal(table.read(), [(1, "2020-04-02"), (2, "2020")])


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (case_reports.country_latest_upsert, case_reports_sql.COUNTRY_LATEST_UPSERT),
        (
            case_reports.timeline_revision_upsert,
            case_reports_sql.TIMELINE_REVISION_UPSERT,
        ),
    ],
    ids=["countries", "timeline"],
)
def test_upsert_job_is_idempotent_regardless_of_batching(
    spark, awkward_data, tmp_path, job, sql
):
    job(spark, awkward_data, str(tmp_path))
    assert_matches_sql(
        job(spark, awkward_data, str(tmp_path), batches=3), awkward_data, sql
    )
