"""PageRank over an edge list with ``source`` and ``target`` columns.

Node IDs and edge weights are computed once. Each iteration moves only the scores: they are joined
to the edges, then summed by target with map-side aggregation. If the scores are too large to
broadcast, edges are partitioned by source. High-degree nodes are salted into several ``parts``,
with the node's score replicated to each.

Contributions to dangling nodes are also sent to one virtual node, whose score therefore equals
their combined score. Extra edges redistribute it uniformly, which avoids a global aggregation.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campustally.operators.ranking import count_by
from campustally.sources.scratch import Materialized, materialize
from campustally.sources.sizes import fits_broadcast, shuffle_partitions

_SCORE_BYTES = 24
_EDGES_PER_PART = 50_000
_CHECKPOINT_INTERVAL = 5
_DANGLING_NODES_ID = -1


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return each ``node``'s ``score`` after a fixed number of iterations. Scores sum to 1.

    Scores are initialized uniformly and split equally across a node's outgoing edges, including
    duplicates. A dangling node (no outgoing edges) distributes its score across all nodes.
    """
    spark = edges.sparkSession
    weighted_edges = materialize(count_by(edges, "source", "target"), "edges")
    nodes = _index_nodes(weighted_edges.rows)
    num_nodes = max(nodes.count, 1)
    num_dangling = nodes.rows.filter("out = 0").count()

    def uniform_share(id_col: str) -> Column:
        return F.when(
            F.col(id_col) == _DANGLING_NODES_ID, num_dangling / num_nodes
        ).otherwise(1 / num_nodes)

    virtual_node = (F.lit(_DANGLING_NODES_ID), F.lit(1 + num_nodes // _EDGES_PER_PART))
    node_ids = nodes.rows.select("id", "parts").union(
        spark.range(1, numPartitions=1).select(*virtual_node)
    )
    virtual_edges = node_ids.select(*virtual_node, "id", "parts", uniform_share("id"))
    transitions = weighted_edges.replaced_by(
        _build_transitions(weighted_edges.rows, nodes).union(virtual_edges)
    )

    incoming_score = F.sum(F.col("share") * F.col("score"))
    new_score = (1 - damping) * uniform_share("to_id") + damping * incoming_score
    scores = node_ids.withColumn("score", uniform_share("id"))
    checkpoint = None
    with _score_joiner(transitions.rows, num_nodes) as join_scores:
        for iteration in range(1, iterations + 1):
            by_target = join_scores(scores).groupBy("to_id")
            scores = by_target.agg(F.max("to_parts"), new_score).toDF(
                "id", "parts", "score"
            )
            if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                checkpoint = (
                    checkpoint.replaced_by(scores)
                    if checkpoint
                    else materialize(scores, "scores")
                )
                scores = checkpoint.rows
    return scores.join(nodes.for_join(), "id").select("node", "score")


def _index_nodes(weighted_edges: DataFrame) -> Materialized:
    """Compute each node's ``id``, total outgoing weight (``out``) and salt count (``parts``)."""
    endpoints = weighted_edges.selectExpr(
        "stack(2, source, n, target, 0L) AS (node, n)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.sum("n").alias("out"),
        F.expr(f"1 + count_if(n > 0) div {_EDGES_PER_PART} AS parts"),
    )
    return materialize(nodes.withColumn("id", F.monotonically_increasing_id()), "nodes")


def _build_transitions(weighted_edges: DataFrame, nodes: Materialized) -> DataFrame:
    """Return the transition probability (``share``) from each node ``id`` to ``to_id``."""
    sources = nodes.for_join(nodes.rows.withColumnRenamed("node", "source"))
    targets = nodes.for_join(nodes.rows.toDF("target", "to_out", "to_parts", "to_id"))
    joined = weighted_edges.join(sources, "source").join(targets, "target")
    target_ids_sql = f"explode(IF(to_out = 0, array(to_id, {_DANGLING_NODES_ID}), array(to_id))) AS to_id"
    return joined.selectExpr(
        "id", "parts", target_ids_sql, "to_parts", "n / out AS share"
    )


@contextmanager
def _score_joiner(
    flows: DataFrame, nodes: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins source scores to ``flows`` without reshuffling ``flows``."""
    if fits_broadcast(flows.sparkSession, nodes * _SCORE_BYTES):
        yield lambda scores: flows.join(F.broadcast(scores.select("id", "score")), "id")
        return
    partitioning = (shuffle_partitions(flows.sparkSession), "id", "part")
    salted = flows.withColumn("part", F.pmod(F.xxhash64("to_id"), "parts")).drop(
        "parts"
    )
    replica_exprs = ("id", "explode(sequence(0, parts - 1)) AS part", "score")
    # If an executor is lost, its cached partitions are recomputed from the materialized flows.
    cached = salted.repartition(*partitioning).persist()
    try:
        yield lambda scores: cached.join(
            scores.selectExpr(*replica_exprs)
            .repartition(*partitioning)
            .hint("shuffle_hash"),
            ["id", "part"],
        )
    finally:
        cached.unpersist()
