"""Test the graph and co-occurrence operators against pure Python references."""

import random
from collections import Counter
from itertools import pairwise, permutations

import pytest
from pyspark.sql import functions as F

from campustally.operators import companions
from campustally.operators.companions import find_top_cooccurrences
from campustally.operators.graphs import connected_components, shortest_depths
from campustally.operators.page_rank import page_rank
from campustally.sources.tables import create_dataframe
from tests.comparing import assert_same_rows, collect_rows


def make_edges_df(spark, edges):
    return create_dataframe(spark, edges, "source int, target int")


@pytest.mark.parametrize("as_if_large", [False, True])
def test_page_rank_handles_duplicate_edges_sinks_and_sources(
    spark, request, monkeypatch, as_if_large
):
    if as_if_large:
        request.getfixturevalue("without_broadcasts")
        monkeypatch.setattr("campustally.operators.page_rank._EDGES_PER_PART", 1)
    edges = [(0, 1), (0, 1), (0, 2), (1, 2), (2, 0), (2, 3), (4, 3), (4, 5)]
    out_degrees, scores = Counter(source for source, _ in edges), [1 / 6] * 6
    for _ in range(7):
        contributions = [
            sum(scores[node] for node in range(6) if not out_degrees[node]) / 6
        ] * 6
        for source, target in edges:
            contributions[target] += scores[source] / out_degrees[source]
        scores = [0.15 / 6 + 0.85 * contribution for contribution in contributions]
    assert_same_rows(page_rank(make_edges_df(spark, edges), 7, 0.85), enumerate(scores))


def test_shortest_depths_handles_long_chains_cycles_and_shortcuts(spark):
    rng = random.Random(8)
    random_edges = [
        (node, node + rng.randint(-9, 6)) for node in rng.sample(range(9, 600), 150)
    ]
    edges = [*pairwise(range(600)), *random_edges, (700, 701), (701, 700), (701, 300)]
    expected, queue = {0: 0}, [0]
    for node in queue:
        for source, target in edges:
            if source == node and target not in expected:
                expected[target] = expected[node] + 1
                queue.append(target)
    depths = shortest_depths(make_edges_df(spark, edges), F.col("node") == 0)
    assert max(expected.values()) > 400
    assert_same_rows(depths, [*expected.items(), (700, None), (701, None)])


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    groups = [range(1500), range(2000, 3000), range(4000, 4002), range(5000, 5001)]
    star_edges = [(2999, leaf) for leaf in groups[1]]
    edges = [*pairwise(groups[0]), *star_edges, (4001, 4000), (5000, 5000)]
    components = dict(collect_rows(connected_components(make_edges_df(spark, edges))))
    assert sorted(components) == [node for group in groups for node in group]
    for group in groups:
        (component_id,) = {components[node] for node in group}
        assert component_id in group


@pytest.mark.parametrize(
    ("block_size", "giant_size"),
    [(256, 1024), (4, 1024), (8, 20), (3, 3)],
    ids=["plain", "blocks", "few giants", "more giants than bits"],
)
def test_top_cooccurrences_are_exact_across_group_size_thresholds(
    spark, block_size, giant_size
):
    rng = random.Random(3)
    sizes = [120, 60, 60, 30, 15, 1] + [rng.randrange(2, 8) for _ in range(110)]
    groups = [rng.sample(range(130 if size > 10 else 70), size) for size in sizes]
    groups += [[500], [501, 502]]
    pair_counts = Counter(pair for group in groups for pair in permutations(group, 2))
    expected, ranks = [], Counter()
    for (item, other), n in sorted(
        pair_counts.items(), key=lambda entry: (-entry[1], entry[0])
    ):
        ranks[item] += 1
        if ranks[item] <= 3:
            expected.append((item, ranks[item], other, n))

    rows = [
        (f"g{group_id}", item)
        for group_id, group in enumerate(groups)
        for item in group
    ]
    members = create_dataframe(spark, rows, "group string, item bigint")
    assert_same_rows(
        find_top_cooccurrences(members, 3, block_size, giant_size), expected
    )


def test_oversized_group_avoids_pair_explosion(spark):
    oversized_group = spark.range(200_000).selectExpr(
        "'crawler' AS group", "id AS item"
    )
    members = oversized_group.union(
        spark.sql("VALUES ('person', 500), ('person', 900)")
    )
    top_pairs = find_top_cooccurrences(members, 2).filter("item IN (0, 500)")
    assert_same_rows(
        top_pairs, [(0, 1, 1, 1), (0, 2, 2, 1), (500, 1, 900, 2), (500, 2, 0, 1)]
    )


def test_many_oversized_groups_avoid_pair_explosion(spark, monkeypatch):
    count_pairs = companions._shared_counts
    max_group_sizes = []

    def count_pairs_spy(members, *args):
        max_group_sizes.append(
            members.groupBy("group").count().agg({"count": "max"}).first()[0]
        )
        return count_pairs(members, *args)

    monkeypatch.setattr(companions, "_shared_counts", count_pairs_spy)
    # Group g contains 20,000 consecutive items starting at g % 4.
    oversized_groups = spark.range(200 * 20_000).selectExpr(
        "string(id % 200) AS group", "id div 200 + id % 4 AS item"
    )
    members = oversized_groups.union(
        spark.sql("VALUES ('person', 500), ('person', 900)")
    )
    top_pairs = find_top_cooccurrences(members, 2).filter("item IN (0, 3, 500, 20001)")
    expected = [(0, 1, 1, 50), (0, 2, 2, 50), (3, 1, 4, 200), (3, 2, 5, 200)]
    expected += [
        (500, 1, 900, 201),
        (500, 2, 3, 200),
        (20001, 1, 3, 100),
        (20001, 2, 4, 100),
    ]
    assert_same_rows(top_pairs, expected)
    assert max(max_group_sizes) < 10
