"""Graph algorithms over an edge list of distinct (source, destination) rows without self-loops.

Each algorithm iterates a join until convergence, with no depth limit. All of them compress
paths as they go, so a chain of n edges takes about log n iterations rather than n. Every iteration
is materialized to shared storage, and every join tolerates skew from high-degree nodes.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.operators.lookup import join_skewed, lookup, prefilter
from ticketloom.session import materialize

# Maximum jump pointers per row in the shortest-path search. Affects the iteration count, never the result.
MAX_JUMP_POINTERS = 8


def connected_components(links: DataFrame) -> DataFrame:
    """Return (id, group_id) for every linked node, where ``group_id`` is the smallest id in its component.

    Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), which rewires each component into a star without ever increasing the edge count.
    """
    edges = links.selectExpr(
        "greatest(source, destination) as high", "least(source, destination) as low"
    )
    edges = materialize(edges.distinct().withColumn("moved", F.lit(True)))
    while not edges.filter("moved").isEmpty():
        # Large star: replace each edge's lower endpoint with that endpoint's smallest neighbour.
        min_by_low = edges.groupBy(F.col("high").alias("low")).agg(
            F.min("low").alias("lowest")
        )
        large_star = lookup(
            edges, min_by_low, ["low"], "left", spread_by=["high"], sized_as=edges
        ).selectExpr(
            "high", "coalesce(lowest, low) as low", "lowest is not null as moved"
        )
        # Small star: link each node's other lower neighbours to its smallest one.
        min_by_high = large_star.groupBy("high").agg(F.min("low").alias("lowest"))
        small_star = lookup(
            large_star,
            min_by_high,
            ["high"],
            "inner",
            spread_by=["low"],
            sized_as=edges,
        ).selectExpr(
            "if(low = lowest, high, low) as high",
            "lowest as low",
            "moved or low != lowest as moved",
        )
        edges = materialize(
            small_star.groupBy("high", "low").agg(F.max("moved").alias("moved"))
        )
    return edges.selectExpr(
        "explode(array(high, low)) as id", "low as group_id"
    ).distinct()


def _with_distance(links: DataFrame) -> DataFrame:
    return (
        links
        if "distance" in links.columns
        else links.withColumn("distance", F.expr("1L"))
    )


def reachable(links: DataFrame) -> DataFrame:
    """Return all-pairs shortest paths as (source, destination, distance), excluding self-pairs.

    Edges are weighted by ``distance``, or 1 if that column is absent. Each iteration appends the shortest
    paths of up to n hops to those of exactly n hops, giving all paths of up to 2n. The result has one
    row per ancestor-descendant pair, so use :func:`descendant_totals` for sums.
    """
    paths = materialize(_with_distance(links).withColumn("hops", F.lit(1)))
    max_hops = 1
    while not (frontier := paths.filter(F.col("hops") == max_hops)).isEmpty():
        prefixes = frontier.selectExpr(
            "source as start", "destination as source", "distance as lead"
        )
        extended_paths = join_skewed(paths, prefixes, ["source"]).selectExpr(
            "start as source",
            "destination",
            "lead + distance as distance",
            f"hops + {max_hops} as hops",
        )
        paths = materialize(
            paths.unionByName(extended_paths.filter("source != destination"))
            .groupBy("source", "destination")
            .agg(F.expr("min(struct(distance, hops)) as best"))
            .select("source", "destination", "best.*")
        )
        max_hops *= 2
    return paths.drop("hops")


def _parents(links: DataFrame) -> DataFrame:
    """Materialize (id, ways_in, parent, reach). Only nodes with in-degree 1 have a parent, at distance ``reach``."""
    endpoints = _with_distance(links).selectExpr(
        "stack(2, destination, source, source, null) as (id, parent)", "distance"
    )
    return materialize(
        endpoints.groupBy("id").agg(
            F.count("parent").alias("ways_in"),
            F.expr("if(count(parent) = 1, max(parent), null) as parent"),
            F.max_by("distance", "parent").alias("reach"),
        )
    )


def _traverse_ancestors(steps: DataFrame) -> DataFrame:
    """Traverse materialized (id, parent, beside) rows by pointer jumping, four times as far each iteration.

    For each id, returns its topmost ancestor ``top``, its ``level`` below that ancestor, and as ``beside``
    the maximum along its path of each node's value plus its parent's level. Paths that enter a cycle
    are flagged ``endless``; for nodes on the cycle itself, ``lowest`` is the cycle's smallest node.
    """
    state = steps.selectExpr(
        "id",
        "parent as top",
        "1L as level",
        "beside",
        "parent as lowest",
        "true as endless",
    )
    progress, prev_progress = None, None
    # Each iteration resolves more paths, until only cyclic ones remain and each has covered its whole cycle.
    while progress is None or (progress.ways and progress != prev_progress):
        ancestors = state.selectExpr(
            "id as top", "struct(top, level, beside, lowest) as above"
        )
        next_state = state
        for _ in range(3):
            next_state = lookup(
                next_state,
                ancestors,
                ["top"],
                "left",
                spread_by=["id"],
                counted_in=state,
            ).selectExpr(
                "id",
                "coalesce(above.top, top) as top",
                "level + coalesce(above.level, 0) as level",
                "greatest(beside + coalesce(above.level, 0), above.beside) as beside",
                "least(lowest, above.lowest) as lowest",
                "above is not null as endless",
            )
        state = materialize(next_state)
        unresolved_stats = state.filter("endless").selectExpr(
            "count(*) as ways", "sum(cast(lowest as decimal(38)))"
        )
        progress, prev_progress = unresolved_stats.first(), progress
    return state


def _merged(dfs: Sequence[DataFrame], amounts: Sequence[str]) -> DataFrame:
    """Union ``dfs``, allowing missing columns, and materialize one row per (id, junction) with ``amounts`` summed."""
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    return materialize(
        combined.groupBy("id", "junction").agg(
            *(
                F.max(name).alias(name)
                for name in ("parent", "ancestor", "reach", "root", "height")
            ),
            F.min("distance").alias("distance"),
            *(F.sum(name).alias(name) for name in amounts),
        )
    )


def _propagate_to_ancestor(rows: DataFrame, amounts: Sequence[str]) -> DataFrame:
    """Re-key ``rows`` by ``ancestor``, adding ``reach`` to their height and distance."""
    return rows.selectExpr(
        "ancestor as id",
        "junction",
        "height + reach as height",
        "distance + reach as distance",
        *amounts,
    )


def _tree_totals(
    trees: DataFrame, exit_edges: DataFrame, amounts: Sequence[str]
) -> DataFrame:
    """Aggregate a forest of (id, parent, reach, height, amounts) with ``exit_edges`` of (id, junction, distance).

    A node's null-junction row holds its subtree's totals and ``height``, and its ``root``. Its other
    rows hold the minimum ``distance`` to each junction the subtree has an exit edge to. In each
    iteration, a node propagates its rows to its current ancestor, then doubles its ancestor pointer.
    """
    nodes = trees.selectExpr("*", "parent as ancestor", "coalesce(parent, id) as root")
    state = materialize(nodes.unionByName(exit_edges, allowMissingColumns=True))
    while not (
        pointers := state.filter("ancestor is not null").select(
            "id", "ancestor", "reach"
        )
    ).isEmpty():
        ancestors = state.filter("junction is null").selectExpr(
            "id as ancestor", "struct(ancestor, reach, root) as above"
        )
        advanced_state = lookup(
            state, ancestors, ["ancestor"], "left", spread_by=["id", "junction"]
        ).withColumns(
            {
                "ancestor": F.col("above.ancestor"),
                "reach": F.expr("reach + above.reach"),
                "root": F.coalesce("above.root", "root"),
            }
        )
        messages = lookup(
            state.drop("ancestor", "reach"),
            pointers,
            ["id"],
            "inner",
            spread_by=["junction"],
        )
        state = _merged(
            [advanced_state, _propagate_to_ancestor(messages, amounts)], amounts
        )
    return state


def _aggregate_subtrees(
    links: DataFrame, node_values: DataFrame, amounts: Sequence[str]
) -> DataFrame:
    """Remove the edges leading into junctions and aggregate the remaining forest with :func:`_tree_totals`.

    ``node_values`` has rows of (id, height, amounts). Nodes missing from it count as one node of height 0.
    """
    parents = _parents(links)
    paths = _traverse_ancestors(
        parents.filter("parent is not null").withColumn("beside", F.lit(0))
    )
    cycle_heads = paths.filter("endless and lowest = id").selectExpr(
        "id", "true as is_head"
    )
    forest = parents.join(cycle_heads, "id", "left").selectExpr(
        "id", "if(is_head, null, parent) as parent", "reach"
    )
    roots = forest.filter("parent is null").selectExpr("id as destination")
    exit_edges = lookup(
        _with_distance(links),
        roots,
        ["destination"],
        "left_semi",
        spread_by=["source"],
        sized_as=parents,
    )
    trees = forest.join(node_values, "id", "left").fillna({"nodes": 1, "height": 0})
    return _tree_totals(
        trees,
        exit_edges.selectExpr("source as id", "destination as junction", "distance"),
        amounts,
    )


def _exit_edges(state: DataFrame) -> DataFrame:
    return state.filter("junction is not null").selectExpr(
        "id as source", "junction as destination", "distance"
    )


def _transitive_closure(exit_edges: DataFrame) -> DataFrame:
    """Return ``exit_edges`` plus their shortest-path extensions to every downstream junction."""
    junctions = exit_edges.selectExpr("destination as source").distinct()
    paths = reachable(
        exit_edges.filter("source != destination").join(
            junctions, "source", "left_semi"
        )
    )
    prefixes = exit_edges.selectExpr(
        "source as start", "destination as source", "distance as lead"
    )
    return exit_edges.union(
        join_skewed(paths, prefixes, ["source"]).selectExpr(
            "start", "destination", "lead + distance"
        )
    )


def _absorb_regions(
    state: DataFrame, trees: DataFrame, legs: DataFrame, amounts: Sequence[str]
) -> DataFrame:
    """Contract junctions whose incoming edges (``legs``) all come from one of ``trees``, unless it is on a cycle.

    With each tree collapsed to a weighted node, these junctions form another forest, which is aggregated
    the same way. The region below such a junction has a single entry, so a node with an exit edge to it
    can add the region's totals to its own and inherit its exit edges without double counting.
    """
    regions = _aggregate_subtrees(legs, trees.select("id", "height", *amounts), amounts)
    region_heads = regions.filter("junction is null")
    cycle_nodes = materialize(
        _transitive_closure(_exit_edges(regions))
        .join(
            region_heads.selectExpr("id as source", "root as destination"),
            ["source", "destination"],
            "left_semi",
        )
        .selectExpr("source as parent", "true as on_ring")
        .distinct()
    )
    contracted = materialize(
        lookup(
            region_heads.filter("parent is not null"),
            cycle_nodes,
            ["parent"],
            "left",
            spread_by=["id"],
        )
        .filter("on_ring is null")
        .select("id", "parent")
    )
    flagged_state = lookup(
        state,
        contracted.toDF("junction", "entered_from"),
        ["junction"],
        "left",
        spread_by=["id"],
    )
    pointers = flagged_state.filter("entered_from is not null").selectExpr(
        "id as ancestor", "junction as id", "distance as reach"
    )
    propagated = _propagate_to_ancestor(
        join_skewed(regions.drop("ancestor", "reach"), pointers, ["id"]), amounts
    )
    return _merged(
        [flagged_state.filter("entered_from is null"), propagated, contracted], amounts
    )


def _contract_regions(state: DataFrame, amounts: Sequence[str]) -> DataFrame:
    """Contract single-entry regions, innermost first, while that is cheaper than enumerating reachable pairs.

    Stops when their junctions cannot form more pairs than ``state`` has rows, or when an iteration
    contracts fewer than an eighth of all junctions. The stopping point does not affect the totals.
    """
    prev_num_junctions = math.inf
    while True:
        trees = state.filter("junction is null and parent is null")
        root_exit_edges = _exit_edges(state).join(
            trees.selectExpr("id as source"), "source", "left_semi"
        )
        in_degrees = root_exit_edges.groupBy("destination").agg(
            F.count("*").alias("ways_in")
        )
        num_junctions, num_single_entry = in_degrees.selectExpr(
            "count(*)", "count_if(ways_in = 1)"
        ).first()
        if (
            8 * num_junctions > 7 * prev_num_junctions
            or num_single_entry**2 <= state.count()
        ):
            return state
        state = _absorb_regions(state, trees, materialize(root_exit_edges), amounts)
        prev_num_junctions = num_junctions


def _max_depth_outside_subtree(subtrees: DataFrame, ids: DataFrame) -> DataFrame:
    """Return (id, beside), where ``beside`` is the maximum depth in a node's tree outside its own subtree.

    ``ids`` must include all non-root ancestors of each node it contains.
    """
    nodes = subtrees.join(ids, "id", "left_semi")
    siblings = prefilter(subtrees, nodes.select("parent").distinct(), spread_by=["id"])
    top_two_heights = (
        siblings.groupBy("parent", "height")
        .agg(F.expr("array_repeat(height, int(least(count(*), 2))) as heights"))
        .groupBy("parent")
        .agg(
            F.expr(
                "slice(sort_array(flatten(collect_list(heights)), false), 1, 2) as tallest"
            )
        )
    )
    sibling_depth_sql = (
        "coalesce(get(tallest, int(height = tallest[0])) + 1, 0) as beside"
    )
    steps = lookup(
        nodes, top_two_heights, ["parent"], "inner", spread_by=["id"], sized_as=subtrees
    )
    return _traverse_ancestors(
        materialize(steps.selectExpr("id", "parent", sibling_depth_sql))
    ).select("id", "beside")


def _reachable_trees(
    subtrees: DataFrame, exit_edges: DataFrame, amounts: Sequence[str]
) -> DataFrame:
    """Return (id, junction, root, depth, amounts) for the tree rooted at each junction reachable from a node."""
    paths = materialize(
        _transitive_closure(exit_edges)
        .filter("source != destination")
        .groupBy(F.col("source").alias("id"), F.col("destination").alias("junction"))
        .agg(F.min("distance").alias("distance"))
        .join(subtrees.selectExpr("id", "root", "height as own_height"), "id")
    )
    trees = subtrees.filter("parent is null").selectExpr(
        "id as junction", "height", *amounts
    )
    reached = lookup(paths, trees, ["junction"], "inner", spread_by=["id"])
    if not (cyclic_paths := paths.filter("junction = root")).isEmpty():
        # A node on a cycle reaches its own tree again, but its subtree is closer directly than through the root.
        outside_depths = _max_depth_outside_subtree(subtrees, cyclic_paths.select("id"))
        height = F.expr("if(junction = root, beside, height)")
        reached = lookup(
            reached, outside_depths, ["id"], "left", spread_by=["junction"]
        ).withColumn("height", height)
    return reached.selectExpr(
        "id",
        "junction",
        "root",
        "greatest(distance + height, own_height) as depth",
        *amounts,
    )


def descendant_totals(links: DataFrame, node_values: DataFrame) -> DataFrame:
    """Return the descendant count, maximum ``depth`` and sums of ``node_values`` for each node with descendants.

    ``node_values`` has an ``id`` and numeric columns; the sums count the node and each descendant once. A
    *junction* is a node with multiple parents, or the smallest node on a cycle that has no such node.
    Removing the edges into junctions leaves a forest, which is aggregated by pointer doubling. A
    node's descendants are its subtree plus the full trees of the junctions it reaches, so it is
    paired only with those junctions. Single-entry regions are first contracted into their parent
    tree, so chains, cycles and chains of diamonds scale linearly. ``links`` is read several
    times, so materialize it first.
    """
    value_cols = [name for name in node_values.columns if name != "id"]
    amounts = ["nodes", *value_cols]
    state = _contract_regions(
        _aggregate_subtrees(
            links, node_values.selectExpr("*", "1L as nodes", "0L as height"), amounts
        ),
        amounts,
    )

    subtrees = state.filter("junction is null")
    exit_edges = _exit_edges(state).filter("source != destination")
    subtotals = subtrees.selectExpr("id", "height as depth", *amounts)
    if not exit_edges.isEmpty():
        reached = _reachable_trees(subtrees, exit_edges, amounts)
        subtotals = subtotals.join(
            reached.filter("junction = root"), "id", "left_anti"
        ).union(reached.select(*subtotals.columns))
    totals = subtotals.groupBy("id").agg(
        F.max("depth").alias("depth"), *(F.sum(name).alias(name) for name in amounts)
    )
    return totals.filter("nodes > 1").selectExpr(
        "id", "nodes - 1 as descendants", "int(depth) as depth", *value_cols
    )


def _extend_paths(state: DataFrame, max_distance: int) -> DataFrame:
    """Run one iteration of :func:`_shortest_paths`: relax each jump pointer, then replace it with its target's.

    A row that would exceed MAX_JUMP_POINTERS keeps its current pointers, except those to settled nodes.
    A row with no pointers is settled, and is retained only while another pointer targets it.
    """
    pointers = state.selectExpr("id", "part", "way", "inline(legs)")
    targets = state.groupBy(F.col("id").alias("top")).agg(
        F.min("way").alias("known"),
        F.expr("count_if(size(legs) > 0) as open_parts"),
        F.max("legs").alias("above"),
    )
    candidate_path_sql = "if(known is null, null, (known.distance + length as distance, known.root as root))"
    extended_pointers_sql = (
        "transform(above, leg -> (leg.top as top, leg.length + length as length))"
    )
    relaxed = (
        lookup(pointers, targets, ["top"], "left", spread_by=["id", "part"])
        .withColumn(
            "further",
            F.expr(
                f"if(open_parts > 1, array((top, length)), {extended_pointers_sql})"
            ),
        )
        .groupBy("id", "part")
        .agg(
            F.min("way").alias("before"),
            F.expr(f"min(least(way, {candidate_path_sql})) as way"),
            F.expr(
                "collect_list((top, length)) filter (where open_parts > 0) as unsettled"
            ),
            F.expr("sort_array(flatten(collect_list(further))) as further"),
        )
    )
    can_improve_sql = (
        f"leg.top != id and leg.length <= coalesce(way.distance, {max_distance})"
    )
    shortest_pointers_sql = f"filter(further, (leg, i) -> {can_improve_sql} and leg.top is distinct from get(further, i - 1).top)"
    next_state = relaxed.withColumn(
        "further", F.expr(shortest_pointers_sql)
    ).selectExpr(
        "id",
        "part",
        "way",
        f"if(size(further) <= {MAX_JUMP_POINTERS}, further, filter(unsettled, leg -> {can_improve_sql})) as legs",
        "way is distinct from before as improved",
    )
    settled = (
        state.filter("size(legs) = 0 and way is not null")
        .groupBy("id")
        .agg(F.min("way").alias("way"))
    )
    settled_targets = settled.join(
        pointers.selectExpr("top as id").distinct(), "id", "left_semi"
    )
    return next_state.union(
        settled_targets.selectExpr("id", "null", "way", "array()", "false")
    )


def _shortest_paths(state: DataFrame, max_distance: int) -> DataFrame:
    """Return (top, way) with each node's minimum (distance, root). ``max_distance`` bounds the path length.

    ``state`` has materialized rows of (id, part, way, legs), where ``legs`` holds (top, length) jump pointers.
    A node's shortest path is the minimum over its rows' known paths and the paths through their pointers.
    This invariant holds when a pointer is replaced by its target's pointers, so pointers double in length
    each iteration, and each iteration reads only the previous one's output.
    """
    files, improved = state.inputFiles(), True
    while improved:
        state = materialize(_extend_paths(state, max_distance))
        files += state.inputFiles()
        improved = not state.filter("improved").isEmpty()
    all_paths = state.sparkSession.read.schema(
        state.select("id", "way").schema
    ).parquet(*files)
    return (
        all_paths.filter("way is not null")
        .groupBy(F.col("id").alias("top"))
        .agg(F.min("way").alias("way"))
    )


def nearest_roots(links: DataFrame) -> DataFrame:
    """Return (id, distance, root) for each node reachable from a root, meaning a node with no incoming edges.

    Ties are broken by the smallest root id. The distance of a node with in-degree 1 is that of the top
    of its chain plus its level, so only nodes with multiple incoming edges are searched. Ladders and chains
    of diamonds with n levels take about log n iterations. A node with in-degree above ``MAX_JUMP_POINTERS``
    gets one row per pointer, and a subgraph wider than that takes one iteration per level. ``links`` is
    read several times, so materialize it first.
    """
    parents = _parents(links)
    chains = _traverse_ancestors(
        parents.filter("parent is not null").withColumn("beside", F.lit(0))
    ).filter("not endless")
    node_levels = chains.select("id", "top", "level").union(
        parents.filter("parent is null").selectExpr("id", "id", "0L")
    )
    junctions = parents.filter("ways_in > 1").selectExpr(
        "id as destination", f"ways_in > {MAX_JUMP_POINTERS} as crowded"
    )
    junction_edges = lookup(
        links, junctions, ["destination"], "inner", spread_by=["source"]
    )
    unsettled = (
        lookup(
            junction_edges,
            node_levels.withColumnRenamed("id", "source"),
            ["source"],
            "inner",
            spread_by=["destination"],
        )
        .groupBy(F.col("destination").alias("id"), "crowded", "top")
        .agg(F.expr("min(level) + 1 as length"))
        .groupBy("id", F.expr("if(crowded, top, null) as part"))
        .agg(F.expr("collect_list((top, length)) as legs"))
    )
    roots = parents.filter("ways_in = 0").selectExpr(
        "id", "(0L as distance, id as root) as way", "array() as legs"
    )
    paths = _shortest_paths(
        materialize(unsettled.unionByName(roots, allowMissingColumns=True)),
        parents.count(),
    )
    node_paths = lookup(node_levels, paths, ["top"], "inner", spread_by=["id"])
    return node_paths.selectExpr(
        "id", "int(way.distance + level) as distance", "way.root"
    ).filter("distance > 0")
