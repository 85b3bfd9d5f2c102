import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from siltflow.llm import jobs, jobs_sql
from siltflow.llm.jaccard import JaccardJoin, drop_near_duplicates
from siltflow.llm.partenum import PartEnum, overlap_matrix
from tests.llm.corpora import make_documents, run_sql
from tests.support import assert_same_rows, create_df, collect_tuples


def shingle_set(text, size):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    )


def reference_similar_pairs(sets, threshold):
    return [
        (left, right, len(a & b) / len(a | b))
        for (left, a), (right, b) in combinations(enumerate(sets), 2)
        if a and len(a & b) >= threshold * len(a | b)
    ]


def reference_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for left, right, _ in edges:
        low, high = sorted((labels[left], labels[right]))
        labels = (
            [low if label == high else label for label in labels]
            if low < high
            else labels
        )
    return labels


@pytest.fixture(scope="module")
def tangle():
    """Return texts that exercise near-duplicate detection.

    Covers exact duplicates, a cluster near the similarity threshold, a chain of successive edits,
    a shared passage and very short texts.
    """
    rng = random.Random(0)

    def make_words(count):
        return [f"w{rng.randrange(10**6)}" for _ in range(count)]

    def mutate(original, num_edits):
        mutated = list(original)
        for _ in range(num_edits):
            index = rng.randrange(len(mutated))
            mutated[index : index + 1] = make_words(rng.randrange(3))
        return mutated

    base_words = make_words(70)
    passage = make_words(40)
    chain = [make_words(60)]
    for _ in range(25):
        chain.append(mutate(chain[-1], 2))
    texts = chain + [mutate(base_words, rng.randrange(8)) for _ in range(150)]
    texts += [passage + make_words(rng.randrange(25)) for _ in range(100)]
    texts += [rng.choices("aAbÄä", k=rng.randrange(7)) for _ in range(60)]
    rng.shuffle(texts)
    return [rng.choice(" \t\n").join(text) for text in texts] + [None]


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(9, 10), Fraction(1)]
)
def test_sets_at_threshold_share_more_signatures_than_either_can_prune(threshold):
    scheme = PartEnum(1, threshold)
    rng = np.random.default_rng(0)
    for num_shared in [*range(1, 120), 500, 3000]:
        num_differing = int(num_shared / threshold) - num_shared
        # Space the differing hashes evenly so they fall into as many groups as possible.
        differing = (
            np.arange(num_differing) / max(num_differing, 1) * 2.0**64
        ).astype(np.uint64)
        shared = rng.integers(1, 2**64, num_shared, np.uint64)
        for split in {0, num_differing // 2, num_differing // 5}:
            sides = [
                np.sort(np.append(shared, exclusive))
                for exclusive in np.split(rng.permutation(differing), [split])
            ]
            # In the worst case, the global ordering prunes the shared signatures first.
            left, right = (
                {band: rest for band, *rest in scheme.signatures(side)}
                for side in sides
            )
            band_matches = [
                (left[band], right[band]) for band in left.keys() & right.keys()
            ]
            assert any(
                len(np.intersect1d(a, b)) > max(slack_a, slack_b)
                for (slack_a, a), (slack_b, b) in band_matches
            )


def test_overlaps_are_exact_for_rare_and_common_shingles():
    rng = random.Random(0)
    sets = [
        set(rng.sample(range(rng.choice([3000, 30_000])), rng.randrange(1, 2500)))
        for _ in range(60)
    ]
    overlaps = overlap_matrix(
        np.array([item for shingles in sets for item in shingles]),
        np.array(list(map(len, sets))),
    )
    assert overlaps.tolist() == [[len(a & b) for b in sets] for a in sets]


@pytest.mark.parametrize(
    ("size", "threshold", "block_shingles"), [(2, "0.8", 1500), (3, "0.9", 1 << 19)]
)
def test_pairs_and_components_match_brute_force(
    spark, tangle, size, threshold, block_shingles
):
    docs = make_documents(spark, tangle)
    join = JaccardJoin(
        docs,
        shingle_words=size,
        threshold=float(threshold),
        block_shingles=block_shingles,
    )
    sets = [shingle_set(text, size) for text in tangle]
    canonical_ids = [
        sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(sets)
    ]
    edges = reference_similar_pairs(sets, Fraction(threshold))
    assert_same_rows(
        join.pairs(),
        [edge for edge in edges if {edge[0], edge[1]} <= set(canonical_ids)],
    )
    expected = zip(
        range(len(sets)),
        map(len, sets),
        reference_components(len(sets), edges),
        canonical_ids,
    )
    assert_same_rows(join.components(), expected)


def test_deduplication_keeps_one_document_per_group_and_all_unmatched_documents(odd):
    deduplicated = drop_near_duplicates(odd)
    assert deduplicated.columns == odd.columns
    assert_same_rows(
        deduplicated.select("doc_id"),
        [(doc_id,) for doc_id in [*range(20), None, *range(100, 106)]],
    )


def test_rows_with_same_doc_id_merge_their_components(spark, as_if_large):
    docs = create_df(
        spark,
        "doc_id int, text string",
        [(1, "a b"), (3, "a b"), (3, "c d"), (2, "C  d"), (None, "a b")],
    )
    components = JaccardJoin(docs).components().select("doc_id", "component_id")
    assert_same_rows(components, [(1, 1), (2, 1), (3, 1), (3, 1), (None, None)])


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(JaccardJoin(make_documents(spark, [])).components()) == []


def test_job_matches_reference_sql(spark, corpus):
    assert_same_rows(
        jobs.near_copy_groups(spark, corpus),
        run_sql(corpus, jobs_sql.NEAR_DUPLICATE_GROUPS_SQL),
    )
