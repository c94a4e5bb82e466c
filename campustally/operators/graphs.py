"""Shortest paths and connected components over a (``source``, ``target``) edge list.

Each iteration is a join and an aggregation with map-side combine. Results are checkpointed to
shared scratch storage, which truncates lineage and limits the cost of a lost executor to one
iteration. Node tables are broadcast only while their measured size allows it.
"""

from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campustally.operators.ranking import count_by
from campustally.sources.scratch import Materialized, materialize

_LEVELS_PER_PRUNING = 8
_PATHS_PER_EDGE = 16
_MIN_PATH_BUDGET = 1_000_000


def shortest_depths(edges: DataFrame, is_start: Column) -> DataFrame:
    """Return each ``node``'s hop count from the nearest ``is_start`` node, or null if unreachable.

    Uses breadth-first search, initially one level per iteration. If the graph turns out to be deep,
    such as a long chain of pages, it advances several levels at once over precomputed short paths.
    """
    graph = materialize(
        edges.selectExpr("source", "target", "1 AS steps").distinct(), "edges"
    )
    nodes = graph.rows.select(
        F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    level = materialize(nodes.filter(is_start).withColumn("depth", F.lit(0)), "level")
    paths = graph.rows
    stride = 1
    depth = 0
    recent_levels = [level]
    pruned_levels = []
    while level.count:
        if len(recent_levels) > _LEVELS_PER_PRUNING:
            # Prune paths into these visited levels, so later anti joins can skip them.
            pruned_levels.append(materialize(_union(recent_levels[:-1]), "levels"))
            remaining = paths.join(
                pruned_levels[-1].for_join(), F.col("target") == F.col("node"), "anti"
            )
            max_rows = max(_PATHS_PER_EDGE * graph.count, _MIN_PATH_BUDGET)
            paths, stride = _extend_paths(
                materialize(remaining, "paths"), stride, 4 * depth, max_rows
            )
            recent_levels = [level]
        frontier = level.for_join(level.rows.filter(F.col("depth") == depth))
        reached = (
            paths.join(frontier, F.col("source") == F.col("node"), "semi")
            .groupBy(F.col("target").alias("node"))
            .agg((F.min("steps") + depth).alias("depth"))
        )
        level = materialize(
            reached.join(_union(recent_levels).hint("merge"), "node", "anti"), "level"
        )
        recent_levels.append(level)
        depth += stride
    return nodes.join(
        _union(pruned_levels + recent_levels).hint("merge"), "node", "left"
    )


def _extend_paths(
    paths: Materialized, stride: int, target_stride: int, max_rows: int
) -> tuple[DataFrame, int]:
    """Extend all shortest paths of up to ``stride`` hops towards ``target_stride`` by doubling.

    Each join's output size is computed first, and doubling stops if it would exceed ``max_rows``.
    """
    while stride < target_stride:
        prefixes = paths.rows.filter(F.col("steps") == stride).selectExpr(
            "source", "target AS via"
        )
        suffixes = paths.rows.withColumnRenamed("source", "via")
        degrees = prefixes.groupBy("via").count().join(count_by(suffixes, "via"), "via")
        (join_size,) = degrees.selectExpr("sum(double(count) * n)").first()
        if not join_size or join_size > max_rows:
            break
        extended = prefixes.join(paths.for_join(suffixes), "via").selectExpr(
            "source", "target", f"steps + {stride}"
        )
        by_endpoints = paths.rows.union(extended).groupBy("source", "target")
        paths = paths.replaced_by(by_endpoints.agg(F.min("steps").alias("steps")))
        stride *= 2
    return paths.rows, stride


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node``'s ``component``, identified by a member. Edge direction is ignored.

    The graph is contracted until no edges remain: every node is merged into the minimum of itself
    and its neighbours. Randomising the node order makes even a long chain shrink by a constant
    factor per iteration (Boegeholz, Brand and Todor, "In-database connected component analysis",
    2020). Each order is used for two iterations, the number needed to collapse a star.
    """
    graph = materialize(_to_undirected(edges), "edges")
    mappings: list[Materialized] = []
    while not mappings or not graph.rows.isEmpty():
        mappings.append(
            materialize(_find_min_neighbours(graph.rows, len(mappings) // 2), "merges")
        )
        mapping = mappings[-1].for_join()
        contracted = _relabel_nodes(
            _relabel_nodes(graph.rows, "source", mapping), "target", mapping
        )
        graph = graph.replaced_by(_to_undirected(contracted.filter("source <> target")))
    # Later mappings have fewer nodes, so composing them in reverse processes the fewest rows.
    components = mappings[-1].rows
    for later, earlier in pairwise(reversed(mappings)):
        components = _relabel_nodes(
            earlier.rows, "component", later.for_join(components)
        )
    return components


def _to_undirected(edges: DataFrame) -> DataFrame:
    ordered = ("least(source, target) AS source", "greatest(source, target) AS target")
    return edges.selectExpr(*ordered).distinct()


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the minimum of itself and its neighbours, by hash unless seed is 0."""

    def build_sort_key(endpoint: str) -> Column:
        order = F.xxhash64(endpoint, F.lit(seed)) if seed else F.lit(0)
        return F.struct(order.alias("order"), F.col(endpoint).alias("component"))

    min_endpoint = F.least(build_sort_key("source"), build_sort_key("target")).alias(
        "first"
    )
    candidates = edges.select(
        F.explode(F.array("source", "target")).alias("node"), min_endpoint
    )
    return candidates.groupBy("node").agg(
        F.min("first")["component"].alias("component")
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Relabel the nodes in ``column`` using ``mapping``, leaving unmapped nodes unchanged."""
    joined = df.join(
        mapping.toDF("_from", "_into"), F.col(column) == F.col("_from"), "left"
    )
    return joined.withColumn(column, F.coalesce("_into", column)).drop("_from", "_into")


def _union(tables: list[Materialized]) -> DataFrame:
    return reduce(DataFrame.union, (table.rows for table in tables))
