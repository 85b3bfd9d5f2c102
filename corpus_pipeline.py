"""Five-stage pipeline that turns raw documents into the token ids of a training mix.

Each stage takes the Spark session, the previous stage's output and the corpus directory, and fits any model it
needs on its own input. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, size

from siltflow.llm.columns import stash_input_columns, restore_input_columns
from siltflow.llm.jaccard import drop_near_duplicates
from siltflow.llm.jobs import TRAINING_MIX, read_table, with_domain
from siltflow.llm.language import fit_language_model, identify_languages
from siltflow.llm.mixing import mix
from siltflow.llm.pii import fit_pii_model, redact_pii
from siltflow.llm.tokenizing import PieceModel, encode_texts
from siltflow.runtime.scratch import IterationCheckpointer

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or a low language score, and fill null ``lang`` values with the prediction.

    If the input has no ``lang`` labels to train on, only documents with no letters are dropped.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    scored_df = identify_languages(
        stash_input_columns(docs, text=col("text"), lang=col("lang")), model
    )
    confident_df = scored_df.filter(col("lang_score") >= MIN_LANGUAGE_SCORE).withColumn(
        "lang", coalesce("lang", "lang_pred")
    )
    return restore_input_columns(confident_df, "lang")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at a Jaccard threshold of 0.8 on 5-word shingles, keeping the smallest id in each cluster.

    Documents with no words are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    return redact_pii(docs, fit_pii_model(docs)).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mix, emitting a document once per epoch that uses it. Documents with no words are dropped."""
    stashed_df = stash_input_columns(
        docs, **{name: col(name) for name in ("doc_id", "text", "lang", "source")}
    )
    return restore_input_columns(mix(with_domain(stashed_df), TRAINING_MIX))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with SentencePiece, returning ``doc_id``, ``lang``, ``source``, ``ids`` and ``n_tokens`` for each row.

    Null text produces no token ids.
    """
    encoded_df = encode_texts(
        docs.select("doc_id", "lang", "source", "text"), PieceModel()
    )
    return encoded_df.drop("text").withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_copies),
    ("pii", redact_personal_data),
    ("mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result to shared storage for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        docs = checkpointer.advance(stage(spark, docs, sf_dir))
    return docs
