"""Tests that splitting hot keys into slices to handle skew does not change results."""

import random

import pytest

from courtcast.operators.components import connected_components
from courtcast.operators.schedule import schedule_groups
from courtcast.operators.skew import (
    broadcast_if_small,
    with_row_numbers,
    with_range_slices,
    split_hot_keys,
)
from courtcast.session import written
from tests.brute_force import make_game
from tests.compare import assert_rows, assert_same_frame


def test_split_hot_keys_assigns_each_row_to_one_output(spark, hot_above):
    df = spark.range(30_000).selectExpr("if(id % 3 = 0, -1, id % 100) AS key")
    assert split_hot_keys(df, ["key"])[1] is None
    hot_above(2_000)
    regular_df, hot_df = split_hot_keys(df, ["key"])
    assert_rows(hot_df.groupBy("key").count(), [(-1, 10_000)])
    assert regular_df.count() == 20_000


def test_detects_hot_key_in_highly_compressible_data(spark):
    df = written(spark.range(6_000_000).selectExpr("7L AS key"))
    regular_df, hot_df = split_hot_keys(df, ["key"])
    assert (regular_df.count(), hot_df.count()) == (0, 6_000_000)


def test_range_slices_preserve_order_and_split_ties(spark, hot_above):
    hot_above(1_000)
    df = spark.range(6_000).selectExpr("if(id % 2 = 0, 3000, id) AS value")
    slices = with_range_slices(df, ["value"]).toPandas().groupby("slice")["value"]
    assert slices.size().sum() == 6_000 and slices.size().max() <= 1_000
    assert (slices.max().to_numpy()[:-1] <= slices.min().to_numpy()[1:]).all()


def test_row_numbers_and_group_sizes_span_slices(spark, hot_above):
    hot_above(100)
    df = spark.range(700).selectExpr("id DIV 330 AS key", "id")
    expected = [(i // 330, i, i % 330 + 1, 330 if i < 660 else 40) for i in range(700)]
    assert_rows(with_row_numbers(df, ["key"], ["id"]), expected)


@pytest.mark.parametrize("task_rows", [10**9, 20], ids=["plain", "hot"])
def test_each_chain_of_games_forms_one_connected_component(table, hot_above, task_rows):
    teams = random.Random(1).sample(range(-50, 1000), 70)
    chains = [teams[:60], teams[60:68], teams[68:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    games = [
        make_game(game_id, *edge) for game_id, edge in enumerate(edges + edges[:5])
    ]
    games.append(make_game(999, teams[0], teams[69], season=2025))
    expected = [
        (1, 2024, team, min(chain), len(chain)) for chain in chains for team in chain
    ]
    expected += [(1, 2025, teams[i], min(teams[0], teams[69]), 2) for i in (0, 69)]
    hot_above(task_rows)
    assert_rows(schedule_groups(table("season_games", games)), expected)


def test_connected_components_merge_across_tasks_and_batches(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    path_edges = [(node, node + 1) for node in range(400)]
    hub_edges = [(5000, node) for node in range(1000, 1250)] + [
        (1249, node) for node in range(6000, 6250)
    ]
    edges_df = spark.createDataFrame(
        path_edges + hub_edges + path_edges[:9] + [(-1, -1)], "a BIGINT, b BIGINT"
    )
    components_df = connected_components(
        edges_df.selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    members = [*range(1001, 1250), 5000, *range(6000, 6250)]
    assert_rows(
        components_df,
        [(node, 0) for node in range(1, 401)] + [(node, 1000) for node in members],
    )


def test_only_small_tables_are_broadcast(spark):
    df = spark.range(10)
    for limit, expect_broadcast in [(9, False), (10, True)]:
        result_df = broadcast_if_small(df, limit)
        assert (
            "broadcast" in result_df._jdf.queryExecution().analyzed().toString()
        ) == expect_broadcast
        assert_same_frame(result_df, df)


def test_size_estimates_stay_bounded_across_iterative_joins(spark):
    df = spark.range(100)
    for _ in range(4):
        df = written(df.join(df.select("id"), "id"))
    assert (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) < 10**6
    )
