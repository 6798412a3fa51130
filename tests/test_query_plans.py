"""Tests for the physical plans of queries when no table is small enough to broadcast."""

import re

import pytest
from courtcast.operators.rankings import ranking_system_accuracy
from courtcast.operators.skew import prefilter_by_keys
from courtcast.queries import brackets, evaluation, features, predictions, teams
from courtcast.session import written


@pytest.fixture
def plan_of(spark, data_dir, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 2000)
    return (
        lambda query: query(spark, data_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (teams.team_game_log, 0),
        (teams.season_records, 1),
        (teams.rolling_form, 1),
        (teams.last_ten_form, 1),
        (features.team_season_features, 7),
    ],
)
def test_plans_have_no_redundant_shuffles(plan_of, query, shuffles):
    assert plan_of(query).count("Exchange ") == shuffles


@pytest.mark.parametrize(
    "query",
    [
        predictions.all_pairs,
        predictions.matchup_lookup,
        brackets.knockout_bracket,
        brackets.round_advance_odds,
        evaluation.baseline_comparison,
        teams.ranking_system_accuracy,
    ],
)
def test_execution_stays_distributed_and_in_the_jvm(plan_of, query):
    disallowed_pattern = "Cartesian|Broadcast|SinglePartition|Python|InArrow|InPandas"
    assert not re.findall(disallowed_pattern, plan_of(query))


@pytest.mark.parametrize(
    "query", [teams.last_ten_form, brackets.knockout_bracket, evaluation.best_trial]
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, query):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(query))


def test_scans_push_down_season_filter_and_prune_columns(plan_of):
    assert plan_of(predictions.predictions_listing).count("EqualTo(season,2026)") == 3
    assert "system_name" not in plan_of(teams.ranking_consensus)


def test_records_and_form_share_scan_and_scoring_prunes_seasons(plan_of):
    assert plan_of(features.team_season_features).count("season_games.parquet") == 2
    seasons = re.search(
        r"season#\d+ IN \(([\d,]+)\)", plan_of(features.scoring_features)
    )[1]
    assert "2026" in seasons and "2021" not in seasons


def test_prefilter_prunes_partitions_for_small_key_set(spark, tmp_path):
    df = spark.range(3000).selectExpr("id AS league_id", "int(2020 + id % 3) AS season")
    df.write.partitionBy("season").parquet(str(tmp_path / "rows"))
    partitioned_df = spark.read.parquet(str(tmp_path / "rows"))
    filtered_df = prefilter_by_keys(
        partitioned_df, df.where("league_id = 4"), df.columns
    )
    assert (
        re.search(r"PartitionFilters: [^\]]*= 2021", get_final_plan(filtered_df))
        and filtered_df.count() == 1
    )
    assert (
        prefilter_by_keys(
            partitioned_df, df.where("league_id < 2000"), df.columns
        ).count()
        == 2000
    )
    assert prefilter_by_keys(partitioned_df, df.limit(0), df.columns).isEmpty()


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )


@pytest.fixture
def split_joins(configure):
    """Return a function that counts AQE skew joins, with size thresholds lowered for test data."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 64)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "16k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")
    return lambda df: get_final_plan(df).count("(skew=true)")


def test_skewed_team_rankings_trigger_skew_join(spark, split_joins):
    ids_df = spark.range(60_000).selectExpr("id", "1L AS league_id", "2025 AS season")
    rankings_df = ids_df.selectExpr(
        "*", "1 ranking_day", "md5(string(id)) system_name", "1 ordinal_rank"
    ).selectExpr("*", "if(id % 3 = 0, 0, id) AS team_id")
    games_df = ids_df.selectExpr("*", "id AS w_team_id", "id AS l_team_id")
    assert (
        split_joins(ranking_system_accuracy(written(rankings_df), written(games_df)))
        >= 1
    )
