import random

from tests.llm import brute_force
from tests.llm.corpora import make_df
from tillwise.llm.components import with_component_ids


def test_finds_chain_and_star_components_across_partitions(spark, as_if_large):
    chain = [(node, node + 1) for node in range(150)]
    star = [(node, 999) for node in range(500, 700)]
    edges = chain + star + [(-5, -6), (-6, -5), (-5, -6), (800, 800)]
    random.Random(0).shuffle(edges)
    nodes = {node for edge in edges for node in edge} | {12345}

    nodes_df = make_df(
        spark, [(node, node) for node in nodes], "node bigint, least_id bigint"
    )
    actual = with_component_ids(
        nodes_df, make_df(spark, edges, "left bigint, right bigint")
    ).collect()
    assert {
        row.node: row.component_id for row in actual
    } == brute_force.connected_components(nodes, edges)
    assert len({row.label for row in actual}) == 5
