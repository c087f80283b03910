"""Hierarchy traversal and connected components in a logarithmic number of passes.

Parent links come from manually maintained tables, so a chain may have any depth, reference a
missing parent or contain a cycle.
"""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count_distinct,
    inline,
    least,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from tallyhouse.operators.skew import salted_join
from tallyhouse.operators.tally import ObservedMetrics
from tallyhouse.workspace import materialize

# Factor by which the jump distance grows with each pass.
_STRIDE = 4
# Joins are salted when a node's degree exceeds this, to spread its edges over many tasks.
_HOT_DEGREE = 50_000


@dataclass(frozen=True)
class Hierarchy:
    """An ancestor index over a table of parent links, built by pointer jumping.

    Pass ``k`` has one row per ``node``. ``stops`` lists the ancestors one, two and three times
    ``4**k`` hops above it. ``top`` is the ancestor ``4**(k + 1)`` hops up, or the root if that comes
    first, ``hops`` is the number of hops taken, and ``lowest`` is the smallest node on the path.
    """

    passes: list[DataFrame]

    @classmethod
    def climb(cls, links: DataFrame) -> "Hierarchy":
        """Index ``links``: one row per ``node``, whose ``parent`` may be null, unknown or itself."""
        known_nodes = links.select(col("node").alias("above"))
        with_parent = links.join(known_nodes, col("parent") == col("above"), "left")
        top = coalesce("above", "node")
        state = materialize(
            with_parent.select(
                "node",
                top.alias("top"),
                (top != col("node")).cast("bigint").alias("hops"),
                least("node", "above").alias("lowest"),
            )
        )
        passes: list[DataFrame] = []
        prev_top_count = None
        while True:
            state = materialize(_follow_shortcuts(state, _STRIDE ** len(passes)))
            passes.append(state)
            max_hops, top_count, lowest_changed = state.agg(
                F.max("hops"), count_distinct("top"), bool_or("lowered")
            ).first()
            all_reached_root = (max_hops or 0) < _STRIDE ** len(passes)
            # Once the set of ``top`` nodes stops shrinking, every unfinished path is inside a cycle.
            # Once ``lowest`` stops changing too, each of those paths has covered its whole cycle.
            only_cycles_left = top_count == prev_top_count and not lowest_changed
            if all_reached_root or only_cycles_left:
                return cls(passes)
            prev_top_count = top_count

    def ends(self) -> DataFrame:
        """Return each ``node`` with its root (``top``) and depth (``hops``).

        ``endless`` flags nodes that lead into a cycle and therefore have no root.
        """
        reaches_cycle = col("hops") == _STRIDE ** len(self.passes)
        return self.passes[-1].select(
            "node", "top", "hops", reaches_cycle.alias("endless")
        )

    def ancestors(self) -> DataFrame:
        """Pair each ``node`` with every ``ancestor``, itself included, at minimum ``distance``."""
        pairs = self.passes[0].selectExpr("node", "node AS ancestor", "0L AS distance")
        for pass_index, shortcuts in enumerate(self.passes):
            new_distance = (
                col("distance") + col("stop").cast("bigint") * _STRIDE**pass_index
            )
            pairs = materialize(
                _explode_to_ancestors(pairs, shortcuts, "ancestor", spread_by="node")
                .groupBy("node", "ancestor")
                .agg(F.min(new_distance).alias("distance"))
            )
        return pairs

    def subtree_sums(self, amounts: DataFrame, *keys: str) -> DataFrame:
        """Sum the other columns over each ``node`` and its descendants, grouped by ``keys``.

        Partial sums are propagated up the shortcuts, so the transitive closure is never built.
        """
        value_types = {
            name: dtype for name, dtype in amounts.dtypes if name not in ("node", *keys)
        }
        sum_exprs = [
            F.sum(name).cast(dtype).alias(name) for name, dtype in value_types.items()
        ]

        # Every member of a cycle is an ancestor of all nodes leading into it, so they share a total.
        cycle_ids = self.passes[-1].selectExpr("node AS top", "lowest AS loop")
        rootless_nodes = materialize(
            self.ends().filter("endless").join(cycle_ids, "top")
        )
        cycle_members = rootless_nodes.selectExpr("top AS node", "loop").distinct()
        cycle_totals = (
            amounts.join(rootless_nodes, "node").groupBy("loop", *keys).agg(*sum_exprs)
        )

        totals = amounts
        for shortcuts in self.passes:
            totals = (
                _explode_to_ancestors(totals, shortcuts, "node")
                .groupBy("node", *keys)
                .agg(*sum_exprs)
            )
        acyclic_totals = totals.join(cycle_members, "node", "left_anti")
        return acyclic_totals.unionByName(
            cycle_members.join(cycle_totals, "loop").drop("loop")
        )


def _follow_shortcuts(state: DataFrame, jump_length: int) -> DataFrame:
    """Run one pointer-jumping pass, chaining ``_STRIDE`` shortcuts of ``jump_length`` hops each."""
    next_jumps = state.selectExpr(
        "node AS top", "top AS next", "hops AS more", "lowest AS next_lowest"
    )
    paths = state.select(
        "node",
        "top",
        "hops",
        "lowest",
        lit(False).alias("lowered"),
        F.slice(array("node"), 1, 0).alias("stops"),
    )
    for step in range(1, _STRIDE):
        is_full_jump = col("hops") == step * jump_length
        stops = when(is_full_jump, concat("stops", array("top"))).otherwise(
            col("stops")
        )
        paths = paths.join(next_jumps, "top").select(
            "node",
            col("next").alias("top"),
            (col("hops") + col("more")).alias("hops"),
            least("lowest", "next_lowest").alias("lowest"),
            (col("lowered") | (col("next_lowest") < col("lowest"))).alias("lowered"),
            stops.alias("stops"),
        )
    return paths


def _explode_to_ancestors(
    rows: DataFrame, shortcuts: DataFrame, at: str, spread_by: str | None = None
) -> DataFrame:
    """Emit each row for its node in column ``at`` (``stop`` 0) and for each of that node's ``stops``.

    If the rows may be skewed towards one node, pass ``spread_by`` to salt the join by that column.
    """
    stops = shortcuts.select(col("node").alias(at), "stops")
    joined = (
        salted_join(rows, stops, at, spread_by) if spread_by else rows.join(stops, at)
    )
    other_cols = [name for name in rows.columns if name != at]
    return joined.select(
        *other_cols, posexplode(concat(array(at), "stops")).alias("stop", at)
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``a``-``b`` with a representative ``component``.

    Each pass contracts every node into whichever of itself and its neighbours has the smallest hash.
    That removes a constant fraction of the nodes on any graph, including long chains (Bögeholz,
    Brand and Todor, "In-database connected component analysis", 2020). Isolated nodes are omitted.
    """
    both_directions = array(
        struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b"))
    )
    contractions: list[tuple[DataFrame, bool]] = []
    for seed in count():
        edges = materialize(
            edges.filter("a <> b").select(inline(both_directions)).distinct()
        )
        if edges.isEmpty():
            break
        node_rank, neighbour_rank = (
            struct(
                xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("node")
            )
            for endpoint in ("a", "b")
        )
        nodes = edges.groupBy(col("a").alias("node")).agg(
            F.min(least(node_rank, neighbour_rank))["node"].alias("component"),
            F.count("*").alias("degree"),
        )
        degree_metrics = ObservedMetrics(nodes, highest=F.max("degree"))
        mapping = materialize(degree_metrics.rows.drop("degree"))
        is_skewed = degree_metrics.totals()["highest"] > _HOT_DEGREE
        contractions.append((mapping, is_skewed))
        edges = _look_up(
            edges.filter("a < b"), mapping.toDF("a", "merged_a"), "b", is_skewed
        )
        edges = _look_up(edges, mapping.toDF("b", "merged_b"), "a", is_skewed)
        edges = edges.selectExpr("merged_a AS a", "merged_b AS b")

    # No edges remain, so the labels start empty. Iterating in reverse joins the small tables first.
    labels = edges.toDF("node", "component")
    for mapping, is_skewed in reversed(contractions):
        labels = _look_up(
            mapping, labels.toDF("component", "final"), "node", is_skewed
        ).select("node", coalesce("final", "component").alias("component"))
    return labels


def _look_up(
    rows: DataFrame, lookup: DataFrame, spread_by: str, hot: bool
) -> DataFrame:
    """Left join on the first column of ``lookup``, salting the join if a key is ``hot``."""
    join_key = lookup.columns[0]
    if hot:
        return salted_join(rows, lookup, join_key, spread_by, "left")
    return rows.join(lookup, join_key, "left")
