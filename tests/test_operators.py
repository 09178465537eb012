import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from tests.by_hand.values import edit_distance
from tests.support import assert_same_rows, rows, settings_changed
from touchline.operators import linear
from touchline.operators.combine import create_small_dataframe
from touchline.operators.components import connected_components
from touchline.operators.latest import earliest_per_key, latest_per_key
from touchline.operators.merge import upsert
from touchline.operators.neighbours import nearest_neighbours
from touchline.operators.ordering import (
    with_lookback_columns,
    number_rows,
    running_total,
)
from touchline.operators.pairs import frequent_pairs, find_large_team_candidates
from touchline.operators.salting import build_skew_join_lookup, add_group_stats
from touchline.operators.spelling import find_fuzzy_matches


def test_deduplication_preserves_nulls_in_selected_row(spark):
    df = create_small_dataframe(
        spark,
        [("a", 1, 9, 5), ("a", 2, 0, None), ("a", 2, 1, 6), (None, 1, 3, 7)],
        "k string, x int, y int, v int",
    )
    assert_same_rows(
        latest_per_key(df, ["k"], ["x", "y"]), [("a", 2, 1, 6), (None, 1, 3, 7)]
    )
    assert_same_rows(
        earliest_per_key(df, ["k"], ["y"]), [("a", 2, 0, None), (None, 1, 3, 7)]
    )


def test_rows_are_numbered_without_gaps_across_partitions(spark):
    with settings_changed(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = number_rows(
            spark.range(5000).repartition(5), [desc("id")], "n", first=10
        )
    assert len(numbered_df.inputFiles()) > 1
    assert_same_rows(numbered_df, [(value, 5009 - value) for value in range(5000)])


@pytest.mark.parametrize("block_rows", [2, 7, 1000])
def test_block_windows_match_standard_windows(spark, block_rows):
    keys = [None] * 5 + ["hot"] * 40 + ["lone"] + ["z"] * 9
    data = [(n, key, n * n % 7) for n, key in enumerate(keys, 1)]
    df = create_small_dataframe(spark, data, "n bigint, key string, v int")
    totals_df = running_total(df, "n", ["key"], col("v"), "total", block_rows)
    result_df = with_lookback_columns(
        totals_df,
        "n",
        ["key"],
        4,
        lambda window: {"recent": F.sum("v").over(window.rowsBetween(-4, 0))},
        block_rows,
    )
    history = [
        [v for m, other_key, v in data if other_key == key and m <= n]
        for n, key, _ in data
    ]
    assert_same_rows(
        result_df,
        [(*row, sum(values), sum(values[-5:])) for row, values in zip(data, history)],
    )


def test_group_stats_aggregate_across_all_salts(spark):
    df = spark.range(20_000).withColumn("key", when(col("id") < 3, col("id")))
    stats_df = (
        add_group_stats(df, ["key"], "id", "group")
        .groupBy("key", "group.size", "group.lowest", "group.highest")
        .count()
    )
    assert_same_rows(
        stats_df,
        [(None, 19_997, 3, 19_999, 19_997), *((n, 1, n, n, 1) for n in range(3))],
    )


def test_lookup_join_splits_skewed_partition(spark, capsys):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    df = spark.range(40_000, numPartitions=4).selectExpr(
        "id", "if(id % 4 = 0, id, 0) AS key"
    )
    with settings_changed(spark, skew_join_conf):
        joined_df = df.join(
            build_skew_join_lookup(df, ["key"], F.count("*").alias("size")), "key"
        )
        assert Counter(row.size for row in joined_df.collect()) == {
            30_001: 30_001,
            1: 9_999,
        }
        joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_upsert_treats_nulls_as_values_but_not_as_keys(spark):
    target_df = create_small_dataframe(
        spark, [(1, 5), (1, None), (2, None), (3, 3), (None, 4)], "k int, v int"
    )
    existing_df, inserted_df = upsert(
        target_df,
        create_small_dataframe(spark, [(1, None), (2, 2), (9, 9)], "k int, v int"),
        ["k"],
        ["v"],
    )
    expected = [
        (1, None, "updated"),
        (1, None, "unchanged"),
        (2, 2, "updated"),
        (3, 3, "unchanged"),
        (None, 4, "unchanged"),
    ]
    assert_same_rows(existing_df, expected)
    assert rows(inserted_df) == [(9, 9, "inserted")]


def test_connected_components_handle_long_chains_and_hubs(spark):
    chain = [(n, n + 1) for n in range(300)]
    star = [(1000, n) for n in range(1001, 1200)]
    edges_df = create_small_dataframe(
        spark,
        [*chain, *star, (2000, None), (None, None), (3000, 3000), (1, 0)],
        "a int, b int",
    )
    components = {}
    for node, component in rows(
        connected_components(edges_df).select("node", "component")
    ):
        components.setdefault(component, []).append(node)
    assert sorted(map(sorted, components.values())) == [
        list(range(301)),
        list(range(1000, 1200)),
        [2000],
        [3000],
    ]


def test_solver_matches_direct_solution_for_damped_system_with_split_hub(spark):
    size, rng = 60, np.random.default_rng(1)
    weights = (rng.random((size, size)) < 0.04) * rng.random((size, size))
    weights[0, 1:] = 1
    weights *= 0.6 / np.maximum(weights.sum(axis=1, keepdims=True), 1e-9)
    base = rng.normal(size=size)
    edges = [(int(a), int(b), weights[a, b]) for a, b in zip(*weights.nonzero())]
    solution_df = linear.solve(
        create_small_dataframe(
            spark, enumerate(base), "node int, base double"
        ).withColumn("scale", lit(1)),
        create_small_dataframe(spark, edges, "node int, target int, weight double"),
        tolerance=1e-10,
        links_per_piece=7,
    )
    assert_same_rows(
        solution_df,
        enumerate(np.linalg.solve(np.eye(size) - weights.T, base).tolist()),
        tolerance=1e-8,
    )


def test_solver_converges_with_one_dominant_edge_weight(spark):
    size, rng = 30, np.random.default_rng(5)
    games = np.triu(rng.integers(0, 3, (size, size)), 1).astype(float)
    games[0, 1] = 1e7
    games += games.T
    scale = 2 + games.sum(axis=1)
    base = rng.normal(size=size) + np.r_[5e6, -5e6, np.zeros(size - 2)]
    edges = [(int(a), int(b), games[a, b] / scale[a]) for a, b in zip(*games.nonzero())]
    solution_df = linear.solve(
        create_small_dataframe(
            spark, zip(range(size), base, scale), "node int, base double, scale double"
        ),
        create_small_dataframe(spark, edges, "node int, target int, weight double"),
        tolerance=1e-6,
    )
    ratings = [value / scale[node] for node, value in sorted(rows(solution_df))]
    assert ratings == pytest.approx(
        np.linalg.solve(np.diag(scale) - games, base), abs=5e-7
    )


@pytest.mark.parametrize(("count", "cell_points"), [(1, 50), (4, 50), (900, 40)])
def test_nearest_neighbours_match_brute_force(spark, count, cell_points):
    # Integer coordinates produce distance ties. A third of the points are identical, and one is an outlier.
    vectors = np.random.default_rng(2).integers(-6, 7, (count, 3)).astype(float)
    vectors[::3], vectors[-1] = 1.0, 500.0
    distances = np.sqrt(((vectors[:, None] - vectors) ** 2).sum(axis=2)).tolist()
    expected = [
        (a, rank, b, distance)
        for a in range(count)
        for rank, (distance, b) in enumerate(
            sorted((d, b) for b, d in enumerate(distances[a]) if b != a)[:5], 1
        )
    ]
    points_df = create_small_dataframe(
        spark, enumerate(vectors.tolist()), "id bigint, vector array<double>"
    )
    assert_same_rows(nearest_neighbours(points_df, 3, 5, cell_points), expected)


@pytest.mark.parametrize("small_team", [1, 5, 100])
def test_frequent_pairs_are_independent_of_team_size_threshold(spark, small_team):
    rng = random.Random(3)
    teams = [
        sorted(rng.sample(range(16), size))
        for size in [2, 3, 4, 5] * 6 + [9, 10, 12, 16]
    ]
    memberships = [
        (team, member, team % 4)
        for team, members in enumerate(teams)
        for member in members
    ]
    pair_counts, pair_points = Counter(), Counter()
    for team, members in enumerate(teams):
        for pair in itertools.combinations(members, 2):
            pair_counts[pair] += 1
            pair_points[pair] += team % 4
    result_df = frequent_pairs(
        create_small_dataframe(spark, memberships, "team int, member int, points int"),
        ["points"],
        4,
        small_team,
    )
    assert_same_rows(
        result_df,
        [
            (*pair, count, pair_points[pair])
            for pair, count in pair_counts.items()
            if count >= 4
        ],
    )


def test_frequent_pairs_avoid_quadratic_pairing_in_large_team(spark):
    members_df = spark.range(100_000).selectExpr(
        "id AS member", "explode(array(-1, id div 2)) AS team"
    )
    assert frequent_pairs(members_df, [], min_teams=2).count() == 50_000


def test_candidate_count_is_linear_for_large_team_of_frequent_members(spark):
    teams_expr = "explode(array(-1, id div 30 * 3, id div 30 * 3 + 1, id div 30 * 3 + 2)) AS team"
    members_df = spark.range(9000).selectExpr("id AS member", teams_expr)
    with_size_df = members_df.selectExpr("*", "if(team = -1, 9000, 30) AS size")
    assert find_large_team_candidates(with_size_df, min_teams=3).count() == 9000 * 29
    assert frequent_pairs(members_df, [], min_teams=4).count() == 9000 * 29 // 2


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_fuzzy_matching_finds_all_pairs_within_edit_distance(spark, max_edits):
    rng = random.Random(4)
    queries, candidates = (
        {"".join(rng.choices("ab😀", k=rng.randrange(10))) for _ in range(150)}
        for _ in range(2)
    )
    result_df = find_fuzzy_matches(
        create_small_dataframe(spark, zip(queries), "text string"),
        create_small_dataframe(spark, zip(candidates), "spelling string"),
        [],
        max_edits,
    )
    pairs = ((a, b, edit_distance(a, b)) for a in queries for b in candidates)
    assert_same_rows(result_df, [pair for pair in pairs if pair[2] <= max_edits])
