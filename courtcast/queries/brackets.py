"""Queries for tournament fields and the brackets simulated from forecasts."""

from pyspark.sql import DataFrame, SparkSession

from courtcast.operators import brackets, field
from courtcast.operators.skew import prefilter_by_keys
from courtcast.seasons import SEASONS
from courtcast.session import checkpointed, scratch_path, written
from courtcast.sources.tables import read_table, read_tables


def parse_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each seed into its region, number and play-in letter."""
    return field.parse_seeds(read_table(spark, data_dir, "tourney_field"))


def seeded_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league's current tournament field with team names and parsed seeds."""
    tourney_field, teams = read_tables(spark, data_dir, "tourney_field", "teams")
    return field.seeded_teams(tourney_field.filter(SEASONS.in_current), teams)


def teams_by_region(
    spark: SparkSession, data_dir: str, export: str | None = None
) -> DataFrame:
    """Return the current field in seed order per region; write nested JSON lists to ``export``."""
    tourney_field, teams = read_tables(spark, data_dir, "tourney_field", "teams")
    ranked_teams = checkpointed(
        field.teams_by_region(tourney_field.filter(SEASONS.in_current), teams)
    )
    _export_json(field.region_lists(ranked_teams), export)
    return ranked_teams


def knockout_bracket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate every game of every bracket, including play-ins, with the favourite winning."""
    return _predicted_games(spark, data_dir).drop("team1_seed", "team2_seed")


def knockout_without_play_ins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the brackets without first-round games that depend on a play-in, leaving no gaps."""
    tourney_field, teams, forecasts = read_tables(
        spark, data_dir, "tourney_field", "teams", "forecasts"
    )
    games = brackets.simulate_brackets(
        brackets.get_entrants_without_play_ins(tourney_field, teams), forecasts
    )
    return games.drop("team1_seed", "team2_seed")


def bracket_summary(
    spark: SparkSession, data_dir: str, export: str | None = None
) -> DataFrame:
    """Return each bracket's champion and games per round; write nested JSON to ``export``."""
    teams = read_table(spark, data_dir, "teams")
    nested_brackets = checkpointed(
        brackets.build_nested_brackets(_predicted_games(spark, data_dir), teams)
    )
    _export_json(nested_brackets, export)
    return brackets.bracket_summary(nested_brackets)


def round_advance_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entrant's exact probability of advancing past each round."""
    tourney_field, forecasts = read_tables(
        spark, data_dir, "tourney_field", "forecasts"
    )
    return brackets.advance_odds(brackets.get_entrants(tourney_field), forecasts)


def bracket_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the predicted brackets of past seasons against actual results."""
    actual_games = read_table(spark, data_dir, "tourney_games")
    return brackets.bracket_backtest(_predicted_games(spark, data_dir), actual_games)


def bracket_with_picks(
    spark: SparkSession, data_dir: str, gathered: DataFrame | None = None
) -> DataFrame:
    """Simulate each entry's bracket, with its picks overriding the predicted winners."""
    tourney_field, *tables = read_tables(
        spark, data_dir, "tourney_field", "forecasts", "bracket_picks"
    )
    return brackets.simulate_entries(
        brackets.get_entrants(tourney_field), *tables, gathered
    )


def entry_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the entries of each played tournament by correctly predicted winners."""
    actual_games = read_table(spark, data_dir, "tourney_games")
    tourney_field, forecasts = read_tables(
        spark, data_dir, "tourney_field", "forecasts"
    )
    # Seasons without results have no standings, so filter them out before the shuffle.
    tourney_field, forecasts = (
        prefilter_by_keys(df, actual_games, ["season"])
        for df in (tourney_field, forecasts)
    )
    materialized_brackets = brackets.materialize_brackets(
        written(brackets.get_entrants(tourney_field)), forecasts
    )
    entry_games = bracket_with_picks(spark, data_dir, materialized_brackets)
    predicted_games = _predicted_games(spark, data_dir, materialized_brackets)
    return brackets.compute_entry_standings(entry_games, predicted_games, actual_games)


def _predicted_games(
    spark: SparkSession, data_dir: str, gathered: DataFrame | None = None
) -> DataFrame:
    tourney_field, forecasts = read_tables(
        spark, data_dir, "tourney_field", "forecasts"
    )
    return brackets.simulate_brackets(
        brackets.get_entrants(tourney_field), forecasts, gathered
    )


def _export_json(df: DataFrame, folder: str | None) -> None:
    df.write.json(folder or scratch_path(df.sparkSession), ignoreNullFields=False)
