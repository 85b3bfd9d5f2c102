import random
from itertools import pairwise

from siltflow.operators.components import connected_components
from tests.support import assert_same_rows, create_df


def test_long_chains_stars_and_rings_each_form_one_component(spark):
    nodes = random.Random(0).sample(range(-500, 500), 420)
    chain = nodes[:200]
    star = nodes[200:400]
    ring = nodes[400:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairwise(ring + ring),
        (None, 1),
        (777, 777),
    ]
    pair, fork = [600, 601], [700, 702, 701]
    edges += [*pairwise(pair), *pairwise(fork)]
    components = connected_components(
        create_df(spark, "one bigint, other bigint", edges), "one", "other"
    )
    assert_same_rows(
        components,
        [
            (node, min(group))
            for group in (chain, star, ring, pair, fork)
            for node in group
        ],
    )
