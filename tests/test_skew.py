from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tallyhouse.analytics import consumption, network
from tallyhouse.operators import graphs
from tallyhouse.operators.skew import replicate_into_tiles, salted_join
from tests.building import collect_sorted


@pytest.fixture
def unaided(configure, many_blocks):
    """Disable automatic broadcast joins and AQE skew join handling."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.enabled": "false",
        }
    )


def test_salted_join_matches_plain_join_and_distributes_hot_key(spark, unaided):
    skewed_df = spark.range(3000).selectExpr(
        "id", "IF(id < 2900, 0, nullif(id % 7, 6)) AS key"
    )
    lookup_df = spark.range(5).selectExpr("id AS key", "id * 10 AS found")
    joined_df = salted_join(skewed_df, lookup_df, "key", "id", "left")
    assert collect_sorted(joined_df) == collect_sorted(
        skewed_df.join(lookup_df, "key", "left")
    )
    assert (
        max(
            Counter(
                collect_sorted(joined_df.select("found", spark_partition_id()))
            ).values()
        )
        < 3000 / 4
    )


def assert_evenly_distributed(df: DataFrame, expected_count: int) -> None:
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    assert (
        partition_sizes.total() == expected_count
        and max(partition_sizes.values()) < expected_count / 4
    )


def test_hierarchy_queries_avoid_skew_with_single_root(spark, unaided):
    facility_df = spark.range(2000).selectExpr("id", "0L AS parent_id")
    assert_evenly_distributed(network.facility_roots(facility_df), 2000)
    units_df = facility_df.selectExpr(
        "id AS org_unit", "parent_id AS parent_unit", "1 AS level"
    )
    assert_evenly_distributed(network.org_unit_ancestors(units_df), 2 * 2000 - 1)


def test_supply_networks_avoid_skew_with_single_network(spark, unaided):
    members_df = spark.range(2000).selectExpr(
        "id AS org_unit", "explode(array(0, id % 3)) group_id"
    )
    assert_evenly_distributed(network.supply_networks(members_df), 2000)


def test_connected_components_avoid_join_skew_on_star_graph(
    spark, unaided, monkeypatch
):
    joins, original_lookup = [], graphs._look_up
    monkeypatch.setattr(graphs, "_HOT_DEGREE", 100)
    monkeypatch.setattr(
        graphs,
        "_look_up",
        lambda *args: joins.append(original_lookup(*args)) or joins[-1],
    )
    labels_df = graphs.connected_components(
        spark.range(4001).selectExpr("id AS a", "2000L AS b")
    )
    assert_evenly_distributed(labels_df, 4001)
    assert labels_df.select("component").distinct().count() == 1
    for edges_df in joins[:2]:
        assert_evenly_distributed(edges_df, 4000)


def test_abc_classes_avoid_skew_with_single_drug(spark, unaided):
    lines_df = spark.range(2000).selectExpr(
        "id AS facility_id",
        "7L AS drug_id",
        "'F-CDRR' AS dataset",
        "CAST(id + 1 AS decimal(18, 4)) AS dispensed_packs",
    )
    assert_evenly_distributed(consumption.facility_abc_classes(lines_df), 2000)


def test_each_pair_in_group_is_compared_in_exactly_one_bounded_tile(spark):
    df = spark.range(65).selectExpr("id", "id < 60 AS crowd")
    tiles = defaultdict(list)
    for row in replicate_into_tiles(df, ["crowd"], "id", 10).orderBy("id").collect():
        tiles[row.crowd, row.tile_low, row.tile_high].append(row)
    pairs = [
        (a.id, b.id)
        for (_, low, high), members in tiles.items()
        for a, b in combinations(members, 2)
        if low == high or a.part != b.part
    ]
    assert sorted(pairs) == [
        *combinations(range(60), 2),
        *combinations(range(60, 65), 2),
    ]
    assert max(map(len, tiles.values())) < 35
