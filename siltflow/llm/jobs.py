"""Predefined jobs that each run one operator on a corpus, a directory containing the Parquet tables used below."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    when,
    xxhash64,
)

from siltflow.llm.chat import format_chats, parse_chats
from siltflow.llm.compression import fit_compression_model, score_quality
from siltflow.llm.jaccard import JaccardJoin
from siltflow.llm.language import fit_language_model, identify_languages
from siltflow.llm.mixing import MixLevel, MixConfig, mix
from siltflow.llm.neighbours import VectorIndex
from siltflow.llm.pii import find_pii, fit_pii_model
from siltflow.llm.pii_labelers import PII_KINDS
from siltflow.llm.quality_rules import apply_quality_rules, fit_log_ratios
from siltflow.llm.sharding import assign_shards, shard_for_key
from siltflow.llm.tokenizing import PieceModel, encode_and_verify
from siltflow.runtime.scratch import checkpoint_to_parquet

NUM_SHARDS = 40
# Default limit on the number of labelled documents used to train the two quality models.
LABELLED_DOCUMENTS = 20_000

# Curated sources by domain. All other sources default to "web".
DOMAINS = {
    "reference": ("src10", "src11", "src12", "src13", "src14"),
    "forums": ("src15", "src16", "src17", "src18", "src19"),
}
# Token budget equal to the corpus size, at most two epochs, and equal source weights within a domain and language.
TRAINING_MIX = MixConfig(
    levels=(
        MixLevel("domain", {"web": 0.5, "reference": 0.35, "forums": 0.15}),
        MixLevel("lang", {"en": 0.4}, default=0.2),
        MixLevel("source"),
    ),
    max_epochs=2,
)


def read_table(spark: SparkSession, corpus: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus}/{name}.parquet")


def is_held_out() -> Column:
    """Flag a deterministic third of the documents as held out from classifier training."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")


def shard_documents(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's shard and slot with 40 shards, and its shard with 41. Record framing adds 16 bytes."""
    text = coalesce("text", lit(""))
    records = read_table(spark, corpus, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + 16).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    records = checkpoint_to_parquet(records).withColumn("law", lit("key"))
    assigned = assign_shards(
        records, [1] * NUM_SHARDS, tie_break=("size", "text_crc32")
    )
    return assigned.withColumn(
        "grown_shard", shard_for_key(col("doc_id"), [1] * (NUM_SHARDS + 1))
    )


def personal_data_spans(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the counts and digest of each document's base PII spans, and all its spans as ``kind:start:end``."""
    docs = read_table(spark, corpus, "documents").select("doc_id", "text")

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("pii_spans", lambda span: span["base"])
    return find_pii(docs, fit_pii_model(docs)).select(
        "doc_id",
        *(count_base_spans(kind.name) for kind in PII_KINDS if kind.base),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("pii_spans")).alias("spans"),
    )


def predicted_languages(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's predicted language and its probability. Training excludes held-out documents."""
    docs = read_table(spark, corpus, "documents")
    predictions = identify_languages(
        docs.select("doc_id", "text"), fit_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out(), "lang_pred", col("lang_score").alias("score")
    )


def formatted_chats(spark: SparkSession, corpus: str) -> DataFrame:
    """Format each conversation as training text, with the spans of the assistant's messages."""
    return format_chats(read_table(spark, corpus, "conversations"))


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and return counts and digests of the turns and loss-masked text."""
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parse_chats(format_chats(turns)).select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss_text").cast("long").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
    )


def nearest_embeddings(spark: SparkSession, corpus: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is a multiple of 50."""
    embeddings = read_table(spark, corpus, "embeddings")
    return VectorIndex(embeddings).search(
        embeddings.filter(col("vec_id") % 50 == 0), k=5
    )


def compression_quality(
    spark: SparkSession, corpus: str, *, max_labels: int = LABELLED_DOCUMENTS
) -> DataFrame:
    """Predict each document's probability of being labelled high quality.

    The model is trained on at most ``max_labels`` labels, sampled by hash from those that are not held out.
    """
    docs = read_table(spark, corpus, "documents").select("doc_id", "text")
    labels = _sample_labels(
        read_table(spark, corpus, "labels").filter(~is_held_out()), max_labels
    )
    score = col("quality_score")
    return score_quality(
        docs, fit_compression_model(docs.join(labels, "doc_id"))
    ).select(
        "doc_id",
        is_held_out(),
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
    )


def piece_ids(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    encoded = encode_and_verify(read_table(spark, corpus, "documents"), PieceModel())
    return encoded.select(
        "doc_id", "ids", size("ids").cast("long").alias("n_tokens"), "round_trip"
    )


def with_domain(docs: DataFrame) -> DataFrame:
    domain_cases = (
        when(col("source").isin(*sources), domain)
        for domain, sources in DOMAINS.items()
    )
    return docs.withColumn("domain", coalesce(*domain_cases, lit("web")))


def training_mix(spark: SparkSession, corpus: str) -> DataFrame:
    """Sample documents according to ``TRAINING_MIX``, with one row for each epoch a document appears in."""
    return mix(with_domain(read_table(spark, corpus, "documents")), TRAINING_MIX)


def near_copy_groups(spark: SparkSession, corpus: str) -> DataFrame:
    """Group near-duplicate documents, linking those whose 3-word shingles have a Jaccard similarity of 0.9 or more."""
    return JaccardJoin(
        read_table(spark, corpus, "documents"), shingle_words=3, threshold=0.9
    ).components()


def rule_verdicts(
    spark: SparkSession, corpus: str, *, max_labels: int = LABELLED_DOCUMENTS
) -> DataFrame:
    """Apply the quality rules and return each document's metrics and result.

    The raw counts cover all documents. The trusted set is at most ``max_labels`` documents labelled high quality.
    """
    docs = read_table(spark, corpus, "documents").select("doc_id", "text")
    positive_labels = _sample_labels(
        read_table(spark, corpus, "labels").filter(col("quality") == 1), max_labels
    )
    return apply_quality_rules(
        docs, fit_log_ratios(docs, docs.join(positive_labels, "doc_id", "left_semi"))
    ).drop("text")


def _sample_labels(labels: DataFrame, max_labels: int) -> DataFrame:
    """Sample training labels by hash. The ``max_labels`` limit makes the result safe to broadcast."""
    distinct_labels = labels.select("doc_id", "quality").dropna().distinct()
    return broadcast(
        checkpoint_to_parquet(
            distinct_labels.orderBy(xxhash64("doc_id", "quality")).limit(max_labels)
        )
    )
