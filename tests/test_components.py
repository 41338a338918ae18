"""Connected components of made-up graphs."""

import random

from skylane.operators.components import connected_components


def test_long_chain_hub_and_separate_groups(spark):
    chain = [(i, i + 1) for i in range(100, 420)]
    random.Random(2).shuffle(chain)
    edges = chain + [(7, i) for i in range(1000, 1200)] + [(3, 2), (2, 3), (5, 5), (None, 9)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    expected = {i: 100 for i in range(100, 421)} | {i: 7 for i in [7, *range(1000, 1200)]} | {2: 2, 3: 2, 5: 5}
    assert got == expected
