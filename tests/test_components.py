"""Connected components of long chains, and vector jobs without a valid vector."""

import random
from millpulse.plans.components import connected_components


def test_long_chain(spark):
    edges = [(i, i + 1) for i in range(300)] + [(900, 901), (901, 900), (5, 5), (None, 7)]
    random.Random(1).shuffle(edges)
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(301)}, 900: 900, 901: 900}
