import csv
import json
import random
from datetime import datetime
from functools import partial

import pytest
from pyspark.sql import Row
from pyspark.sql.types import StructType

from moodwire.plans import case_reports, training_data, tweet_collection
from moodwire.sources import csv_files
from moodwire.sources.imports import import_files
from moodwire.sources.json_documents import extract_json_object
from moodwire.sources.tables import read_table
from tests.helpers import assert_rows_equal, evaluate

# Fragments for synthetic text, covering values that CSV readers and writers often special-case.
TEXT_FRAGMENTS = [
    "a",
    " ",
    ",",
    '"',
    "\\",
    "\n",
    "\r",
    "\r\n",
    "\t",
    "#",
    "\0",
    "\ufeff",
    "😀",
    "null",
]


def generate_random_texts(seed: int):
    rng = random.Random(seed)
    while True:
        yield "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 4)))


def test_csv_round_trips_arbitrary_strings_and_matches_stdlib_reader(spark, tmp_path):
    texts = generate_random_texts(1)
    rows = [
        (next(texts), str(n), None if n % 5 else next(texts), next(texts))
        for n in range(3000)
    ]
    df = spark.createDataFrame(rows, "a STRING, n STRING, b STRING, c STRING")
    csv_files.write_csv(df, str(tmp_path / "out"))

    assert_rows_equal(csv_files.csv_header_scan(spark, str(tmp_path / "out")), rows)
    stdlib_rows = []
    for path in (tmp_path / "out").glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *records = csv.reader(file)
        assert header == df.columns
        stdlib_rows += records
    assert_rows_equal(stdlib_rows, [[value or "" for value in row] for row in rows])


def test_csv_field_parsing_is_independent_of_quoting_and_previous_line(spark):
    texts = generate_random_texts(2)
    rng = random.Random(3)

    def encode_field(value: str) -> str:
        is_quoted = '"' in value or "," in value or rng.random() < 0.5
        return '"' + value.replace('"', '""') + '"' if is_quoted else value

    cases = []
    for _ in range(5000):
        values = ["4", *(next(texts) for _ in range(rng.randint(0, 3)))]
        line = ",".join(map(encode_field, values))
        line = line.removesuffix('"') if rng.random() < 0.3 else line
        cases.append((line, *[value or None for value in [*values, "", ""][:3]]))

    noisy_lines = [
        text for case in cases for text in (next(texts) + next(texts), case[0])
    ]
    parse = partial(csv_files.csv_fields, names=["a", "b", "c"])
    assert evaluate(spark, parse, noisy_lines)[1::2] == [case[1:] for case in cases]


def test_repeated_export_replaces_output_and_keeps_header_and_backup(
    spark, tiny_data, tmp_path
):
    output = tmp_path / "tweets"
    tweet_collection.tweet_csv_export(spark, tiny_data, str(output))
    exported = tweet_collection.tweet_csv_export(spark, tiny_data, str(output))

    assert_rows_equal(
        exported,
        read_table(spark, tiny_data, "tweet_archive").select(*exported.columns),
    )
    headers = {path.read_text("utf-8").split("\n")[0] for path in output.glob("*.csv")}
    assert headers == {"Tweet,Matched Keywords,Date,User,Source,Tweet ID,Tweet URL"}
    (backup_dir,) = (tmp_path / "_replaced").iterdir()
    assert_rows_equal(csv_files.read_tweets(spark, str(backup_dir)), exported)


@pytest.mark.parametrize("target", [".", "notes.txt"])
def test_export_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        csv_files.write_csv(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_external_tweet_csv_is_read_with_correct_types(spark, tmp_path):
    path = tmp_path / "tweets.csv"
    tweet = (
        'said "hi",\nleft',
        "Covid19",
        datetime(2020, 4, 1, 8, 30),
        "ann",
        "web",
        2**60,
        "u",
    )
    with path.open("w", newline="") as file:
        header = [
            "Tweet",
            "Matched Keywords",
            "Date",
            "User",
            "Source",
            "Tweet ID",
            "Tweet URL",
        ]
        csv.writer(file).writerows([header, tweet])

    assert_rows_equal(csv_files.read_tweets(spark, str(path)), [tweet])
    inferred = csv_files.read_csv_with_header(spark, str(path))
    assert dict(inferred.dtypes)["Date"].startswith("timestamp")
    assert_rows_equal(inferred.select("Tweet", "Tweet ID"), [(tweet[0], 2**60)])


def test_csv_profile_infers_types_and_counts_nulls(spark, sample_data):
    profile = tweet_collection.tweet_csv_profile(spark, sample_data).collect()
    archive = read_table(spark, sample_data, "tweet_archive").select(
        *csv_files.TWEET_COLUMNS
    )
    counts = [(len(column), column.count(None)) for column in zip(*archive.collect())]

    assert [(row.row_count, row.null_count) for row in profile] == counts
    non_string_types = {
        row.column_name: row.data_type for row in profile if row.data_type != "string"
    }
    assert non_string_types == {"Date": "timestamp", "Tweet ID": "bigint"}


def test_read_tweets_raises_on_header_mismatch(spark, tmp_path):
    (tmp_path / "other.csv").write_text("a,b,c,d,e,f,g\n1,2,3,4,5,6,7\n")
    with pytest.raises(Exception, match="header does not conform"):
        csv_files.read_tweets(spark, str(tmp_path)).collect()


def test_headerless_file_gets_positional_names_and_inferred_types(spark, tmp_path):
    (tmp_path / "training.csv").write_text(
        '"4","9000000000","d","q","ann","a ""b"", c"\n'
    )
    df = csv_files.read_headerless_csv(spark, str(tmp_path))
    assert df.dtypes[:2] == [("_c0", "int"), ("_c1", "bigint")]
    assert df.first()._c5 == 'a "b", c'


def test_labelled_lines_are_not_truncated_by_special_characters_or_field_count(
    spark, tmp_path
):
    lines = [
        "4,1,d,q,u,ab\uffffcd",
        "0,2,d,q,u\uffff,kept",
        "4,3,d,q,u,wide" + ",x" * 21_000,
    ]
    lines.append('0,4,d,q,u,"' + '""a' * 50_000)
    (tmp_path / "training.csv").write_text("\n".join(lines), encoding="utf-8")
    loaded = training_data.training_file_load(spark, "unread", str(tmp_path)).drop(
        "line_id"
    )
    assert_rows_equal(
        loaded, [("ab\uffffcd", 4), ("kept", 0), ("wide", 4), ('"a' * 50_000, 0)]
    )


def test_labelled_file_import_is_idempotent_for_posts_and_rejects(spark, tmp_path):
    content = (
        b'polarity,id\r\n4,1,d,q,u,a\r4,1,d,q,u,a\n\nx,"+2"\n0,1.17E+16,d,q,u,b\n \n'
    )
    (tmp_path / "training.csv").write_bytes(content)
    file = f"{tmp_path}/training.csv"
    output = f"{tmp_path}/tables"
    for _ in range(2):
        posts = training_data.labelled_file_import(spark, "unread", file, output)
    assert_rows_equal(posts, [(1, 4, "d", "q", "u", "a")] * 2 + [(2, *[None] * 5)])
    rejected = spark.read.parquet(f"{output}/rejected/training_csv")
    assert_rows_equal(rejected, zip(["polarity,id", "0,1.17E+16,d,q,u,b", " "]))


def test_import_rejects_tweets_corrupted_by_spreadsheet_formatting(spark, tmp_path):
    (tmp_path / "tweets.csv").write_text(
        "Tweet,Matched Keywords,Date,User,Source,Tweet ID,Tweet URL\n"
        "a,,2020-04-30 12:00:00,,,7,\nb,,,,,1.25E+18,\nc,,4/30/2020 12:00,,,8,\nd,,,,,,\n"
    )
    import_files(spark, "tweets_csv", f"{tmp_path}/tweets.csv", str(tmp_path))
    imported = read_table(spark, str(tmp_path), "tweet_archive").select(
        "tweet_id", "created_at"
    )
    assert_rows_equal(imported, [(7, datetime(2020, 4, 30, 12))])
    rejected = spark.read.parquet(f"{tmp_path}/rejected/tweets_csv").select(
        imported.columns
    )
    assert_rows_equal(
        rejected, [("1.25E+18", None), ("8", "4/30/2020 12:00"), (None, None)]
    )


def test_world_case_map_from_raw_files(spark, tmp_path):
    records = [
        {"Country": name, "TotalConfirmed": 3, "Date": "2020"}
        for name in ("Avon", "Brook")
    ]
    (tmp_path / "summary.json").write_text(json.dumps({"Countries": records}, indent=2))
    (tmp_path / "codes.csv").write_text("Country,Code\nAvon,007\nbrook,BR\n")
    import_files(spark, "summary_json", str(tmp_path / "*.json"), str(tmp_path))

    world_map = case_reports.world_case_map(
        spark, str(tmp_path), str(tmp_path / "codes.csv")
    )
    assert_rows_equal(world_map.drop("fetch_id"), [("007", 3)])


def test_json_type_mismatch_nulls_only_the_affected_field(spark):
    schema = "s STRING, n BIGINT, x DOUBLE, b BOOLEAN, a ARRAY<STRUCT<n BIGINT>>"
    bodies = [
        '{"k": {"s": "7", "n": 0, "n": 7, "x": 7.5, "b": true, "a": [{"n": 1}, 5, {"n": "1"}]}}',
        '{"k": {"s": 7, "n": "7", "x": "7.5", "b": 1, "a": {"n": 1}}}',
        '{"k": {"S": "7", "n": 7.0, "x": 7}}',
        '{"k": {}} trailing',
        '{"k": []}',
    ]
    documents = spark.createDataFrame([(body,) for body in bodies], "body STRING")
    assert_rows_equal(
        extract_json_object(documents, "k", StructType.fromDDL(schema)),
        [
            ("7", 7, 7.5, True, [Row(n=1), None, Row(n=None)]),
            (None, None, None, None, None),
            (None, None, 7.0, None, None),
        ],
    )
