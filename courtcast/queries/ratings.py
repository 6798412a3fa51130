"""Queries that compute, tune and backtest Elo ratings."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from courtcast.operators import TEAM_SEASON, baselines, elo
from courtcast.operators.elo_tuning import compare_elo_settings
from courtcast.plans.ratings import SEASON_RATINGS, rate_new_games
from courtcast.sources.namespace import Namespace
from courtcast.sources.tables import read_table, read_tables

FIRST_RUN_ENDS = datetime(2026, 2, 1, tzinfo=UTC)


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's Elo rating at the end of each season."""
    return elo.elo_ratings(read_table(spark, data_dir, "season_games"))


def elo_game_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both teams' pre-game ratings and the implied win probability for each game."""
    return elo.elo_game_odds(read_table(spark, data_dir, "season_games"))


def elo_resume(
    spark: SparkSession, data_dir: str, cut: datetime = FIRST_RUN_ENDS
) -> DataFrame:
    """Return the ratings after each of two incremental batches, split by load time at ``cut``."""
    games = read_table(spark, data_dir, "season_games")
    namespace = Namespace.scratch(spark)
    rate_new_games(namespace, games.filter(col("loaded_at") < cut), batch_id=1)
    previous_df = namespace.read(SEASON_RATINGS).withColumnRenamed(
        "elo_rating", "earlier_rating"
    )
    rate_new_games(namespace, games.filter(col("loaded_at") >= cut), batch_id=2)
    return previous_df.join(namespace.read(SEASON_RATINGS), TEAM_SEASON, "right")


def elo_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate 18 Elo configurations on their next-game predictions."""
    return compare_elo_settings(read_table(spark, data_dir, "season_games"))


def elo_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest end-of-season ratings on tournament games against the seed baseline."""
    games, field = read_tables(spark, data_dir, "tourney_games", "tourney_field")
    return baselines.elo_backtest(games, elo_ratings(spark, data_dir), field)
