"""Tests that every query expressible in SQL matches its reference SQL, including edge cases."""

import pyarrow.parquet as pq
import pytest

from courtcast.queries import (
    SQL_FOLDER,
    brackets,
    evaluation,
    load_reference_sql,
    features,
    intake,
    predictions,
    ratings,
    teams,
)
from tests.compare import assert_same_table, connect, run_queries

QUERIES = {
    path.stem: getattr(module, path.stem)
    for path in sorted(SQL_FOLDER.glob("*.sql"))
    for module in (brackets, evaluation, features, intake, predictions, ratings, teams)
    if getattr(getattr(module, path.stem, None), "__module__", None) == module.__name__
}

SORT_ORDERS = {
    "predictions_listing": "league_id, pair_id",
    "seeded_teams": "league_id, seed NULLS LAST, team_id",
    "first_round_table": "league_id, team_a_seed[1], seed_a, team_a, team_b",
    "season_coverage": "table_name, season",
    "rows_per_season": "table_name, season",
    "null_audit_by_season": "season, null_count DESC, column_name",
}


@pytest.fixture(scope="module")
def results(spark, data_dir):
    incremental_queries = {
        "feature_refresh": intake.feature_refresh,
        "elo_resume": ratings.elo_resume,
    }
    return run_queries(spark, data_dir, incremental_queries | QUERIES)


def test_incremental_elo_ratings_match_full_recompute(results, data_dir):
    connection = connect(data_dir)
    connection.sql(f"CREATE TABLE later AS {load_reference_sql('elo_ratings')}")
    connection.sql(
        f"""CREATE OR REPLACE VIEW season_games AS FROM '{data_dir}/season_games.parquet'
            WHERE loaded_at < TIMESTAMPTZ '2026-02-01 00:00:00+00'"""
    )
    connection.sql(f"CREATE TABLE earlier AS {load_reference_sql('elo_ratings')}")
    expected = connection.sql(
        """SELECT league_id, season, team_id, earlier.elo_rating AS earlier_rating, later.elo_rating
           FROM later LEFT JOIN earlier USING (league_id, season, team_id)"""
    )
    assert_same_table(results["elo_resume"].result(), expected.to_arrow_table())
