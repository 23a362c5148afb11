"""Connected components of small made-up graphs."""

from rillet.operators.components import connected_components


def test_components_of_a_chain_a_star_and_a_ring(spark):
    chain = [(i, i + 1) for i in range(60)]
    star = [(100, i) for i in range(101, 130)]
    ring = [(200 + i, 200 + (i + 1) % 9) for i in range(9)]
    rows = connected_components(spark.createDataFrame(chain + star + ring, "a long, b long")).collect()
    assert all(r.component == (0 if r.node < 100 else r.node // 100 * 100) for r in rows)
    assert len(rows) == 61 + 30 + 9
