"""Helpers for building small test corpora. All words are synthetic."""

from __future__ import annotations

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "en": "th ing wh er sh ed ly ea ight ow".split(),
    "de": "sch ung keit ein ch pf tz ber ü ach".split(),
    "nl": "sch ij aa oe ver ee ui cht en ge".split(),
    "fr": "eau é oi ment aux ç ou è ier elle".split(),
    "es": "ción ñ ado rr ll os ue ez ó ja".split(),
}

# Column names that the operators use for intermediate values and outputs.
CONFLICTING_COLUMNS = """row position one shard slot path identity tokens epoch draws words unigrams lines n_words kept guess
lang_pred lang_score quality_score pii_spans redacted ids digest place signature band domain _slice _twin_doc_id
_left_salt""".split()


def prose(draw: random.Random, words: int, lang: str = "en") -> str:
    return " ".join(
        "".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 3)))
        for _ in range(words)
    )


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its doc_id."""
    return create_df(spark, "doc_id long, text string", enumerate(texts))


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create typical documents plus edge cases.

    Covers nulls in every document column, empty and very long texts, duplicates and conflicting column names.
    """
    rng = random.Random(0)
    rows = [
        (doc_id, prose(rng, 80, lang), lang, "src0", 1)
        for doc_id, lang in enumerate(["en", "fr"] * 10)
    ]
    rows += [
        rows[0],
        (None, prose(rng, 60), "en", "src1", 1),
        (100, None, None, None, None),
        (101, "", "en", "src1", 0),
        (102, " \t\n", "en", "src1", 3),
        (103, "12 345 !?", "fr", "src1", 9),
        (104, prose(rng, 40_000), None, None, 1),
        (105, "ing" * 30_000, "en", "src1", 1),
        (106, rows[1][1], "fr", "src12", 1),
    ]
    extra_columns = {name: lit("the caller's") for name in CONFLICTING_COLUMNS} | {
        "odd.name": create_map(lit(1), lit(2))
    }
    return create_df(spark, DOCUMENT_SCHEMA, rows).withColumns(extra_columns)


def run_sql(corpus: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{corpus}/documents.parquet'"
        )
        return pa.table(connection.sql(statement))
