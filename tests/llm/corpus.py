"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.llm.tables import CORPUS_SCHEMAS
from moodwire.sources.tables import create_small_dataframe

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = """document _document origin words lines line dropped position fingerprint keeper
    hash item size pool ids piece length host slice page node above part _range _end a.b""".split()

_SYLLABLES = "ka lo mi ne ru sa te vo wi zu bra cle dri fo gu".split()


def prose(n_words: int, seed, syllables: list[str] = _SYLLABLES) -> str:
    """Generate seeded random text in which repeated n-grams are rare."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(n_words)
    )


# (id, text) pairs covering nulls, blanks, non-Latin scripts, a very long text, duplicate and null
# ids, and a duplicate row.
EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \t\n\v\f\r"),
    (4, "One"),
    (
        5,
        "ÉCOLE\xa0İstanbul ΟΔΟΣ e\u0301 \u0301x 😀\u2028it's 12 <|endoftext|> \x1c\x00 #&|",
    ),
    (6, "\n".join(prose(40, line) for line in range(1800))),
    (7, prose(80, "first")),
    (7, prose(80, "second")),
    (None, prose(80, "third")),
    (None, prose(80, "fourth")),
    (-(2**63), prose(80, "fifth")),
    (8, prose(80, "twice")),
    (8, prose(80, "twice")),
]


def make_corpus_table(
    spark: SparkSession, name: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame with the named corpus schema. Omitted trailing columns are null."""
    return create_small_dataframe(spark, list(rows), CORPUS_SCHEMAS[name]).coalesce(2)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_conflicting_columns(make_corpus_table(spark, "documents", rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add extra columns to check that operators handle column name collisions."""
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})
