"""Queries for regular-season team statistics and rankings."""

from pyspark.sql import DataFrame, SparkSession

from courtcast.operators import TEAM_SEASON, form, games, rankings, records, schedule
from courtcast.sources.tables import read_table, read_tables


def team_game_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each regular-season game into one row per team."""
    return games.team_game_log(read_table(spark, data_dir, "season_games"))


def season_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wins, losses and scoring averages per team and season."""
    return records.season_records(read_table(spark, data_dir, "season_games"))


def away_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the away win rate per team and season."""
    return records.away_record(read_table(spark, data_dir, "season_games"))


def box_score_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-game box score averages for each team and season."""
    return records.box_score_averages(read_table(spark, data_dir, "box_scores"))


def efficiency_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shooting percentages, assist-to-turnover ratio and rebounds per team and season."""
    return records.with_efficiency_ratios(box_score_averages(spark, data_dir)).select(
        *TEAM_SEASON, "fg_pct", "fg3_pct", "ft_pct", "ast_to_ratio", "total_rebounds"
    )


def rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each team's wins over a rolling ten-game window within each season."""
    return form.rolling_form(read_table(spark, data_dir, "season_games"))


def last_ten_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's win rate over its last ten games of each season."""
    return form.final_form(read_table(spark, data_dir, "season_games"))


def schedule_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of teams in each season's schedule graph."""
    return schedule.schedule_groups(read_table(spark, data_dir, "season_games"))


def ranking_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rank, best rank and number of ranking entries per team and season."""
    return rankings.ranking_consensus(read_table(spark, data_dir, "team_rankings"))


def final_ranking_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ranking consensus using only each system's latest rank for each team."""
    return rankings.final_ranking_consensus(
        read_table(spark, data_dir, "team_rankings")
    )


def ranking_system_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ranking system's accuracy at predicting tournament game winners."""
    return rankings.ranking_system_accuracy(
        *read_tables(spark, data_dir, "team_rankings", "tourney_games")
    )


def approx_rank_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and spread of ranks per team and season."""
    return rankings.rank_quantiles(read_table(spark, data_dir, "team_rankings"))


def approx_ranking_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of ranking systems, teams and lists per season."""
    return rankings.ranking_coverage(read_table(spark, data_dir, "team_rankings"))
