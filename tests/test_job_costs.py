"""Tests for the shuffle and storage costs of the jobs."""

from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import udf

from courtcast.operators import audits, features, records, skew
from courtcast.plans import features as feature_plan
from courtcast.session import METHOD_LIMIT_SETTING, written
from courtcast.sources import namespace as namespaces
from tests.brute_force import make_game
from tests.compare import assert_rows, assert_same_frame


def get_shuffled_columns(plan) -> set[str]:
    """Return the names of the columns that pass through any shuffle in a physical plan."""
    children, output = plan.children(), plan.output()
    output_columns = {output.apply(i).name() for i in range(output.size())}
    child_shuffled_columns = (
        get_shuffled_columns(children.apply(i)) for i in range(children.size())
    )
    return (output_columns if plan.nodeName() == "Exchange" else set()).union(
        *child_shuffled_columns
    )


def test_pairs_are_not_shuffled_after_feature_join(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    ids_df = spark.range(50).selectExpr("id", "id % 5 AS league_id", "2026 AS season")
    teams_df = written(
        ids_df.selectExpr("league_id", "season", "id AS team_id", "id AS wins")
    )
    pairs_df = written(
        ids_df.selectExpr("league_id", "season", "id AS team_a", "id + 5 AS team_b")
    )
    plan = (
        features.with_pair_features(pairs_df, teams_df)
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert get_shuffled_columns(plan) == {*pairs_df.columns, *teams_df.columns}


@pytest.mark.parametrize(
    ("most_teams", "most_rows"), [(9, 99), (2, 99), (9, 4), (0, 0)]
)
def test_pair_features_are_independent_of_season_size_thresholds(
    spark, monkeypatch, hot_above, most_teams, most_rows
):
    monkeypatch.setattr(features, "MAX_SEARCHED_TEAMS", most_teams)
    hot_above(most_rows)
    teams = [
        (1, 1, 5),
        (1, 2, 3),
        (1, 3, None),
        (1, 3, 4),
        (2, 1, 9),
        (None, 1, 7),
        (2, None, 8),
    ]
    pairs = [(1, 1, 2), (1, 3, 1), (1, 2, 9), (2, 1, 2), (2, None, 1), (None, 1, 1)]
    teams = spark.createDataFrame(teams, "league_id LONG, team_id LONG, wins LONG")
    pairs = spark.createDataFrame(pairs, "league_id LONG, team_a LONG, team_b LONG")
    input_dfs = (written(df.selectExpr("*", "2026 AS season")) for df in (pairs, teams))
    expected = [
        (1, 1, 2, 5, 3, 2),
        (1, 3, 1, 0, 5, -5),
        (1, 3, 1, 4, 5, -1),
        (1, 2, 9, 3, 0, 3),
        (2, 1, 2, 9, 0, 9),
        (2, None, 1, 0, 9, -9),
        (None, 1, 1, 0, 0, 0),
    ]
    assert_rows(features.with_pair_features(*input_dfs).drop("season"), expected)


def test_merge_within_cleared_leagues_skips_checkpoint(spark, namespace, monkeypatch):
    df = spark.range(4).selectExpr("id AS league_id", "0 AS version")
    namespace.replace("rows", df)
    monkeypatch.setattr(
        namespaces, "checkpointed", lambda _: pytest.fail("the rows were copied")
    )
    for version in (1, 2):
        updates_df = df.filter(f"league_id = {version}").selectExpr(
            "league_id", f"{version} AS version"
        )
        cleared_df = df.filter(f"league_id IN ({version}, 3)")
        partition_by = namespace.by_league()
        namespace.merge(
            "rows",
            updates_df,
            ["league_id"],
            cleared_df,
            None,
            partition_by,
            within_cleared=True,
        )
    assert_rows(namespace.read("rows"), [(0, 0), (1, 1), (2, 2)])


@pytest.mark.parametrize("partition_by", [None, "id % 2"])
def test_stored_tables_are_compressed_with_zstd(spark, namespace, partition_by):
    namespace.replace(
        "rows", spark.range(4, numPartitions=1), partition_by=partition_by
    )
    file_metadata = map(pq.read_metadata, Path(namespace.root).rglob("*.parquet"))
    assert {
        metadata.row_group(0).column(0).compression for metadata in file_metadata
    } == {"ZSTD"}


def test_namespace_sets_codegen_method_limit_unless_already_configured(spark, tmp_path):
    session = spark.newSession()
    session.conf.unset(METHOD_LIMIT_SETTING)
    namespaces.Namespace(session, str(tmp_path))
    assert session.conf.get(METHOD_LIMIT_SETTING) == "8000"
    session.conf.set(METHOD_LIMIT_SETTING, "20000")
    namespaces.Namespace(session, str(tmp_path))
    assert session.conf.get(METHOD_LIMIT_SETTING) == "20000"


def test_games_shuffle_only_source_columns_and_box_scores_shuffle_once(
    table, configure
):
    configure("spark.sql.adaptive.enabled", False)
    games_df = written(table("season_games", [make_game(1, 1, 2), make_game(2, 2, 1)]))
    plan = records.records_and_form(games_df)._jdf.queryExecution().executedPlan()
    assert get_shuffled_columns(plan) <= set(games_df.columns)
    box_scores_df = written(table("box_scores", [(1, 1, 2024, 1, 1, 2)]))
    plan = (
        records.box_score_averages(box_scores_df)._jdf.queryExecution().executedPlan()
    )
    assert plan.toString().count("Exchange ") == 1


def test_training_null_audit_does_not_need_feature_values(
    namespace, table, monkeypatch
):
    source_rows = {
        "season_games": [make_game(1, 1, 2), make_game(2, 1, 2)],
        "tourney_games": [make_game(3, 1, 2), make_game(4, 1, 3)],
        "box_scores": [],
        "tourney_field": [],
        "pair_list": [],
    }
    for name, rows in source_rows.items():
        namespace.replace(name, table(name, rows))
    audited_dfs = []
    original_null_audit = audits.null_audit

    def spy_null_audit(df, *keys):
        audited_dfs.append(df)
        return original_null_audit(df, *keys)

    monkeypatch.setattr(audits, "null_audit", spy_null_audit)
    feature_plan.build_features(namespace)
    (pairs_df,) = (df for df in audited_dfs if "a_wins" in df.columns)
    assert_rows(pairs_df.select("a_wins", "b_losses"), [(0, 0), (0, None)])
    source_dfs = map(namespace.read, ["tourney_games", feature_plan.UNFILLED_FEATURES])
    full_features_df = features.training_features(*source_dfs, fill=False)
    assert_same_frame(
        namespace.read("report_training_nulls"),
        original_null_audit(full_features_df, ["season"]),
    )


def test_pair_list_is_read_once_for_planning_and_once_for_join(spark, table):
    rows_read = spark.sparkContext.accumulator(0)
    count_reads_udf = udf(
        lambda: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()
    pairs_df = written(
        table("pair_list", [(f"2026_1_{team_id}", 1, 2) for team_id in (2, 3, 4)])
    )
    teams_df = spark.range(4).selectExpr(
        "1L league_id", "2026 season", "id team_id", "id wins"
    )
    scoring_df = features.scoring_features(pairs_df.filter(count_reads_udf()), teams_df)
    assert_rows(scoring_df.select("team_b", "diff_wins"), [(2, -1), (3, -2), (4, 1)])
    assert rows_read.value == 2 * 3


@pytest.mark.parametrize(("most_teams", "most_values"), [(9, 9), (3, 9), (0, 1)])
def test_edge_case_pair_ids_join_features_from_their_own_season(
    spark, table, monkeypatch, most_teams, most_values
):
    monkeypatch.setattr(features, "MAX_SEARCHED_TEAMS", most_teams)
    monkeypatch.setattr(skew, "MAX_PUSHED_VALUES", most_values)
    teams = [(1, 2026, 1, 5), (1, 2026, 2, None), (1, 2025, 1, 7), (1, None, 1, 8)]
    teams += [(None, 2026, 1, 9), *((1, 2020, team_id, 1) for team_id in range(4))]
    teams = spark.createDataFrame(
        teams, "league_id LONG, season INT, team_id LONG, wins LONG"
    )
    expected = [
        *[("2026_1_2", 1, 5, 0)] * 2,
        ("2025_2_1", 1, 0, 7),
        ("2026_1_2", None, 0, 0),
        ("1999_1_2", 1, 0, 0),
    ]
    malformed = [(None, 1), ("", 1), ("2020-1-2", 1)]
    for rows in (expected, []):
        pairs_df = table("pair_list", [row[:2] for row in rows] + malformed)
        scoring_df = features.scoring_features(pairs_df, teams)
        assert_rows(scoring_df.select("pair_id", "league_id", "a_wins", "b_wins"), rows)


def test_other_seasons_do_not_affect_scoring_join_partitioning(
    spark, table, monkeypatch
):
    monkeypatch.setattr(features, "MAX_SEARCHED_TEAMS", 2)
    monkeypatch.setattr(skew, "MAX_DEALT_ROWS", 1)
    season_expr = "if(id < 2, 2026, 2020) AS season"
    teams_df = spark.range(9).selectExpr(
        "1L league_id", season_expr, "id team_id", "id wins"
    )
    scoring_df = features.scoring_features(
        table("pair_list", [("2026_0_1", 1, 2)]), written(teams_df)
    )
    assert scoring_df.rdd.getNumPartitions() == 3


def test_feature_build_counts_keys_once_per_pair_table(namespace, table, monkeypatch):
    source_rows = {
        "season_games": [make_game(1, 1, 2)],
        "tourney_games": [make_game(2, 2, 1)] * 2 + [(3,)],
    }
    for name in (
        "season_games",
        "box_scores",
        "tourney_field",
        "tourney_games",
        "pair_list",
    ):
        namespace.replace(name, table(name, source_rows.get(name, [])))
    measure_seasons_spy = Mock(wraps=features._measure_seasons)
    monkeypatch.setattr(features, "_measure_seasons", measure_seasons_spy)
    for action in ("built", "reused"):
        assert set(feature_plan.build_features(namespace).values()) == {action}
        assert measure_seasons_spy.call_count == 2
    null_counts_df = namespace.read("report_training_nulls").filter(
        "column_name = 'a_seed_num'"
    )
    assert_rows(
        null_counts_df.select("season", "null_count", "row_count"), [(2024, 2, 2)]
    )
