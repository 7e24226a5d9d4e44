"""Helpers for building small test tables and comparing results."""

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.plans.catalog import JOBS
from moodwire.sources.tables import TABLE_SCHEMAS, get_table_path

_SPARK_TYPE_NAMES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
}


def make_table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the named table's schema. Omitted columns are null."""
    return spark.createDataFrame(list(rows), TABLE_SCHEMAS[name])


def write_tables(spark: SparkSession, data_dir: Path, **tables: Iterable[dict]) -> str:
    for name, rows in tables.items():
        make_table(spark, name, rows).coalesce(2).write.parquet(
            get_table_path(str(data_dir), name)
        )
    return str(data_dir)


def evaluate(spark: SparkSession, column_fn, texts: Iterable[str | None]) -> list:
    """Apply a column function to each text and return the results in input order."""
    df = spark.createDataFrame([(text,) for text in texts], "text STRING")
    result: Column = column_fn(F.col("text"))
    return [row[0] for row in df.select(result).collect()]


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def get_reference_sql(job_name: str) -> str | None:
    """Return a job's reference query from its sibling ``_sql`` module, or None if it has none."""
    module = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(import_module(module), job_name.upper(), None)
        if find_spec(module)
        else None
    )


def run_sql(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over the tables in `data_dir` and return its schema and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        result = connection.sql(sql)
        types = [_SPARK_TYPE_NAMES.get(str(t), str(t).lower()) for t in result.types]
        return list(zip(result.columns, types)), result.fetchall()


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert the same rows, including duplicates, in any order, with a float tolerance of 1e-9."""
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that `df` matches the query's schema and rows, and return the row count."""
    expected_dtypes, rows = run_sql(data_dir, sql)
    assert df.dtypes == expected_dtypes
    assert_rows_equal(df, rows)
    return len(rows)


def pairwise_auc(labeled_scores: Iterable[tuple[bool, float]]) -> float | None:
    """Compute ROC AUC from (is_positive, score) tuples by brute-force pairwise comparison."""
    labeled_scores = list(labeled_scores)
    positives = [score for is_positive, score in labeled_scores if is_positive]
    negatives = [score for is_positive, score in labeled_scores if not is_positive]
    if not positives or not negatives:
        return None
    concordant_pairs = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return concordant_pairs / (len(positives) * len(negatives))


def _sorted_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            round(value, 7) for value in row if isinstance(value, float)
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
