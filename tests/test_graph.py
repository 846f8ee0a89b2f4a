"""Connected components, also along chains that no fixed number of passes would cover."""

from __future__ import annotations

from claimlens.operators.graph import connected_components


def test_long_chain_and_star(spark):
    chain = [(i, i + 1) for i in range(200)]
    star = [(1000, 1000 + i) for i in range(1, 50)]
    links = spark.createDataFrame([*chain[::-1], *star, *star, (5000, 5000), (None, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(201)} | {1000 + i: 1000 for i in range(50)}
