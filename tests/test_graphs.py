from collections import Counter
from random import Random

import pytest

from tallyhouse.analytics.network import supply_networks
from tallyhouse.operators.graphs import Hierarchy
from tests.building import collect_sorted


def generate_parent_links(
    seed: int, chain_length: int, cycle_length: int, tail_length: int
) -> dict:
    """Generate a chain, a cycle with a tail, dangling links and random nodes, with shuffled IDs."""
    rng = Random(seed)
    links = {("chain", n): ("chain", max(n - 1, 0)) for n in range(chain_length + 1)}
    links |= {
        ("loop", n): ("loop", (n + 1) % cycle_length) for n in range(cycle_length)
    }
    links |= {
        ("tail", n): ("tail", n - 1) if n else ("loop", 0) for n in range(tail_length)
    }
    links |= {("odd", n): ("odd", rng.randrange(8)) for n in range(6)}
    node_ids = dict(zip(links, rng.sample(range(1000), len(links))))
    return {
        node_ids[node]: node_ids.get(parent, -1) for node, parent in links.items()
    } | {1000: None}


def follow_links(links: dict, node: int) -> list[int]:
    path = [node]
    while links[path[-1]] in links and links[path[-1]] not in path:
        path.append(links[path[-1]])
    return path


@pytest.mark.parametrize(
    "shape", [(1, 2, 0), (16, 4, 1), (3, 17, 16), (2, 70, 0), (65, 3, 40)]
)
def test_hierarchy_matches_naive_traversal(spark, shape):
    links = generate_parent_links(sum(shape), *shape)
    paths = {node: follow_links(links, node) for node in links}
    hierarchy = Hierarchy.climb(
        spark.createDataFrame([*links.items()], "node long, parent long")
    )

    for node, root, hops, has_cycle in hierarchy.ends().collect():
        *visited, last = paths[node]
        assert has_cycle == (links[last] in visited)
        assert has_cycle or (root, hops) == (last, len(visited))

    pairs = [
        (node, ancestor, n)
        for node, path in paths.items()
        for n, ancestor in enumerate(path)
    ]
    assert collect_sorted(hierarchy.ancestors()) == sorted(pairs)

    amounts = [(node, node % 2, node) for node in [*links, 5000] if node % 3]
    totals = Counter()
    for node, key, amount in amounts:
        for ancestor in paths.get(node, []):
            totals[ancestor, key] += amount
    sums_df = hierarchy.subtree_sums(
        spark.createDataFrame(amounts, "node long, k int, v long"), "k"
    )
    assert collect_sorted(sums_df, "node", "k", "v") == sorted(
        (*group_key, total) for group_key, total in totals.items()
    )


def test_long_chain_converges_in_few_passes(spark):
    hierarchy = Hierarchy.climb(
        spark.range(4000).selectExpr("id AS node", "id - 1 AS parent")
    )
    assert len(hierarchy.passes) == 6
    assert hierarchy.ends().filter("top <> 0 OR hops <> node OR endless").isEmpty()


def test_supply_networks_match_reference_connected_components(spark):
    rng = Random(5)
    members = [(f"c{n + step}", f"chain{n}") for n in range(150) for step in (0, 1)]
    members += [(f"r{rng.randrange(200)}", f"g{rng.randrange(90)}") for _ in range(160)]
    members += [("hub", f"spoke{n}") for n in range(40)] + [("alone", "own")] * 2

    networks = []
    for unit, group in members:
        overlapping = [
            network for network in networks if unit in network[0] or group in network[1]
        ]
        networks = [network for network in networks if network not in overlapping]
        units, groups = zip(({unit}, {group}), *overlapping)
        networks.append((set().union(*units), set().union(*groups)))
    expected = [
        (unit, min(units), len(units), len(groups))
        for units, groups in networks
        for unit in units
    ]

    members_df = spark.createDataFrame(
        [*members, ("stray", None)], "org_unit string, group_id string"
    )
    assert collect_sorted(supply_networks(members_df)) == sorted(expected)
