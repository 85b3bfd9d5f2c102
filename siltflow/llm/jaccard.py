"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Group documents with identical shingle sets into equivalence classes, each represented by its smallest id.
2. Generate :mod:`PartEnum signatures <siltflow.llm.partenum>` for each set, and prune as many of the most frequent
   ones as possible without losing matches. This removes most collisions caused by boilerplate or chance.
3. Group representatives that still share a signature into neighbourhoods, so every similar pair falls in one.
4. Verify each neighbourhood exactly, in blocks of bounded size.

No step materialises every candidate pair, and no task holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from fractions import Fraction
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    md5,
    row_number,
    size,
    when,
)
from xxhash import xxh3_128_digest

from siltflow.functions.json_types import quoted
from siltflow.llm.columns import stash_input_columns, restore_input_columns
from siltflow.llm.neighbourhoods import find_similar_pairs, spanning_links
from siltflow.llm.partenum import PartEnum
from siltflow.llm.workers import decoded, map_texts
from siltflow.operators.components import connected_components
from siltflow.operators.joins import join_lookup
from siltflow.operators.sizes import repartition_if_small
from siltflow.operators.skew import HotKeys
from siltflow.runtime.scratch import staged, checkpoint_to_parquet
from siltflow.runtime.session import default_settings, get_shuffle_partitions

# Each step materialises its output to a table, after which its shuffle files are no longer needed.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# A signature is a hot key if at least _HOT_FROM sampled documents have it. The sample only affects partitioning.
_SAMPLED_DOCUMENTS, _HOT_FROM = 2000, 8
_TEXTS_PER_BATCH = 256


class JaccardJoin:
    """Matches documents (``doc_id``, ``text``) whose shingle sets have a similarity of at least ``threshold``.

    Text is split on ASCII whitespace, with A to Z lowercased. Its shingle set contains the 64-bit hashes of its
    distinct n-grams of ``shingle_words`` words; a shorter text is a single shingle. Rows with a null id, null text
    or no words never match. Rows that share an id are treated as one document, which gets the matches of all
    their texts.

    ``block_shingles`` is the block size. It bounds per-task memory and has no effect on results.
    """

    def __init__(
        self,
        docs: DataFrame,
        *,
        shingle_words: int = 5,
        threshold: float = 0.8,
        block_shingles: int = 1 << 19,
    ):
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be above 0 and at most 1"
            )
        self._spark = docs.sparkSession
        self._texts = docs.select(
            col("doc_id").cast("long"), col("text").cast("binary")
        )
        self._scheme = PartEnum(
            shingle_words, Fraction(threshold).limit_denominator(10**6)
        )
        self._block_shingles = block_shingles
        self.membership = self._classes()
        """For each row: ``doc_id``, ``n_shingles`` and ``class_id``, the smallest id with the same shingle set."""

    def pairs(self) -> DataFrame:
        """Return every pair of similar classes as ``left_id`` < ``right_id`` and their ``similarity``.

        Together with :attr:`membership` this is the full join result. Unlike :meth:`components`, the output grows
        quadratically with the size of a near-duplicate cluster.
        """
        with self._neighbourhoods() as members:
            return checkpoint_to_parquet(
                find_similar_pairs(members, self._scheme, self._block_shingles)
            )

    def components(self) -> DataFrame:
        """Return :attr:`membership` with ``component_id``, the smallest id in each row's connected component."""
        class_edges = self.membership.select("doc_id", "class_id")
        with self._neighbourhoods() as members, spanning_links(
            members, self._scheme, self._block_shingles
        ) as edges:
            component_ids = connected_components(
                class_edges.union(edges), "doc_id", "class_id"
            ).toDF("doc_id", "reached")
        return join_lookup(self.membership, component_ids, ["doc_id"]).select(
            "doc_id",
            "n_shingles",
            coalesce("reached", "doc_id").alias("component_id"),
            "class_id",
        )

    def _classes(self) -> DataFrame:
        return_type = "n_shingles long, digest binary"
        fingerprint = map_texts(
            self._spark,
            partial(_fingerprint_shingles, self._scheme),
            return_type,
            col("text"),
        )
        fingerprints = (
            repartition_if_small(self._texts)
            .select("doc_id", fingerprint.alias("set"))
            .select("doc_id", "set.*")
        )
        with staged(fingerprints) as fingerprints:
            duplicate_digests = (
                fingerprints.filter(col("n_shingles") > 0)
                .groupBy("digest")
                .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                .filter(col("first") < col("last"))
            )
            class_id = when(col("first") < col("doc_id"), col("first")).otherwise(
                col("doc_id")
            )
            joined_df = join_lookup(fingerprints, duplicate_digests, ["digest"])
            return checkpoint_to_parquet(
                joined_df.select("doc_id", "n_shingles", class_id.alias("class_id"))
            )

    @contextmanager
    def _neighbourhoods(self) -> Iterator[DataFrame]:
        """Yield a staged table of ``neighbourhood``, ``doc_id`` and ``shingles``, valid until the context exits."""
        with ExitStack() as stack:
            stack.enter_context(
                default_settings(self._spark, _SHUFFLE_CLEANUP_SETTINGS)
            )
            with staged(self._rarest_shared_signatures()) as doc_signatures:
                members = stack.enter_context(
                    staged(_assign_neighbourhoods(doc_signatures))
                )
            shingles = map_texts(
                self._spark,
                partial(_shingles_as_int64, self._scheme),
                "array<long>",
                col("text"),
            )
            texts = join_lookup(self._texts, members, ["doc_id"], "inner").withColumn(
                "shingles", shingles
            )
            shingle_sets = texts.select(
                explode("neighbourhoods").alias("neighbourhood"), "doc_id", "shingles"
            )
            yield stack.enter_context(staged(shingle_sets.filter(size("shingles") > 0)))

    def _signatures(self, texts: DataFrame) -> DataFrame:
        generate_batches = partial(_generate_signature_batches, self._scheme)
        return texts.dropna().mapInArrow(
            generate_batches, "signature long, doc_id long, band int, spare int"
        )

    def _rarest_shared_signatures(self) -> DataFrame:
        """Return ``signature`` and ``doc_id`` for representatives' shared signatures, pruning the most frequent."""
        sample_size = max(_SAMPLED_DOCUMENTS, get_shuffle_partitions(self._spark))
        fraction = sample_size / max(self.membership.count(), sample_size)
        sample_counts = (
            self._signatures(self._texts.sample(fraction, seed=0))
            .groupBy("signature")
            .count()
        )
        hot_keys = sample_counts.filter(col("count") >= _HOT_FROM).select(
            "signature", (col("count") / fraction).alias("estimate")
        )
        hot_keys = checkpoint_to_parquet(
            hot_keys.orderBy(desc("estimate"), "signature").limit(
                _HOT_FROM * sample_size
            )
        )

        # Salt hot signatures to avoid skew; their estimated frequency is accurate enough for ranking.
        signatures = self._signatures(repartition_if_small(self._texts)).join(
            broadcast(hot_keys), "signature", "left"
        )
        salt = when(col("estimate").isNotNull(), col("doc_id"))
        frequency = coalesce(
            "estimate", count("*").over(Window.partitionBy("signature", salt))
        )
        shared_signatures = signatures.withColumn("holders", frequency).filter(
            col("holders") > 1
        )

        duplicates = self.membership.groupBy("doc_id").agg(
            F.max("class_id").alias("class_id")
        )
        duplicates = duplicates.filter(col("class_id") < col("doc_id"))
        frequency_window = Window.partitionBy("doc_id", "band", "spare").orderBy(
            desc("holders"), "signature"
        )
        return (
            shared_signatures.join(duplicates, "doc_id", "left_anti")
            .withColumn("place", row_number().over(frequency_window))
            .filter(col("place") > col("spare"))
            .select("signature", "doc_id")
        )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each near-duplicate cluster found by :class:`JaccardJoin`.

    Unmatched rows are kept. Rows with the same id and text are deduplicated, using the other columns as tie-breakers.
    """
    components = JaccardJoin(
        docs, shingle_words=shingle_words, threshold=threshold
    ).components()
    duplicate_ids = checkpoint_to_parquet(
        components.filter(col("component_id") < col("doc_id")).select("doc_id")
    )
    other_columns = docs.drop("doc_id", "text").columns
    tie_breakers = {
        f"rest_{index}": col(quoted(name)).cast("string")
        for index, name in enumerate(other_columns)
    }
    keyed_df = stash_input_columns(
        docs, doc_id=col("doc_id"), digest=md5("text"), **tie_breakers
    )
    dedup_window = Window.partitionBy("doc_id", "digest").orderBy(
        "doc_id", *tie_breakers
    )
    ranked_df = join_lookup(
        keyed_df, duplicate_ids, ["doc_id"], "left_anti"
    ).withColumn("place", row_number().over(dedup_window))
    return restore_input_columns(ranked_df.filter(col("place") == 1))


def _assign_neighbourhoods(doc_signatures: DataFrame) -> DataFrame:
    """Assign ``neighbourhoods`` to each ``doc_id`` so that all documents sharing a signature have one in common.

    Each signature is assigned to the smallest id that shares any signature with one of its documents. This maps the
    many signatures of a near-duplicate cluster to a single neighbourhood, so the cluster is verified only once.
    """
    hot_keys = HotKeys(doc_signatures, ["signature"])
    id_bounds = doc_signatures.groupBy("signature").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    shared_signatures = id_bounds.filter(col("first") < col("last")).drop("last")
    signature_neighbourhoods = (
        join_lookup(
            doc_signatures, shared_signatures, ["signature"], "inner", hot=hot_keys
        )
        .withColumn("first", F.min("first").over(Window.partitionBy("doc_id")))
        .groupBy("signature")
        .agg(F.min("first").alias("neighbourhood"))
    )
    assignments = join_lookup(
        doc_signatures, signature_neighbourhoods, ["signature"], "inner", hot=hot_keys
    )
    return assignments.groupBy("doc_id").agg(
        collect_set("neighbourhood").alias("neighbourhoods")
    )


def _fingerprint_shingles(scheme: PartEnum, text: str) -> tuple[int, bytes]:
    shingles = scheme.shingles(text)
    return len(shingles), xxh3_128_digest(shingles.tobytes())


def _shingles_as_int64(scheme: PartEnum, text: str) -> np.ndarray:
    return scheme.shingles(text).view(np.int64)


def _generate_signature_batches(
    scheme: PartEnum, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records = (
        (signatures, doc_id, band, num_prunable)
        for batch in batches
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"])
        for band, num_prunable, signatures in scheme.signatures(
            scheme.shingles(decoded(text))
        )
    )
    for chunk in batched(records, _TEXTS_PER_BATCH):
        signatures, doc_ids, bands, prunable_counts = zip(*chunk)
        signature_counts = list(map(len, signatures))
        yield pa.record_batch(
            {
                "signature": np.concatenate(signatures),
                "doc_id": np.array(doc_ids, np.int64).repeat(signature_counts),
                "band": np.array(bands, np.int32).repeat(signature_counts),
                "spare": np.array(prunable_counts, np.int32).repeat(signature_counts),
            }
        )
