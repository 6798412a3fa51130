"""Queries for pair lists, published predictions and submissions."""

from pyspark.sql import DataFrame, SparkSession

from courtcast.operators import pairs, predictions
from courtcast.plans.prediction import FIRST_ROUND, PREDICTIONS
from courtcast.seasons import SEASONS
from courtcast.session import scratch_path
from courtcast.sources.namespace import Namespace
from courtcast.sources.submission import read_submission, write_submission
from courtcast.sources.tables import read_table, read_tables


def parse_pair_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse submission IDs into their components, flagging malformed and misordered IDs."""
    return pairs.parse_pair_ids(read_table(spark, data_dir, "pair_list"))


def all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a submission template with every team pair in each league, for both stages."""
    return pairs.blank_submission(read_table(spark, data_dir, "teams"))


def distinct_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct teams that appear in any requested pair."""
    return pairs.distinct_teams(
        pairs.requested_pairs(read_table(spark, data_dir, "pair_list"))
    )


def submission_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the forecasts cover each league's submission template."""
    return pairs.submission_check(
        *read_tables(spark, data_dir, "pair_list", "forecasts")
    )


def submission_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the current season's forecasts as a submission and read it back."""
    output_dir = scratch_path(spark)
    write_submission(
        read_table(spark, data_dir, "forecasts").filter(SEASONS.in_current), output_dir
    )
    return read_submission(spark, output_dir)


def pick_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's predicted winner, both win probabilities and the confidence."""
    return predictions.with_picks(read_table(spark, data_dir, "forecasts"))


def enrich_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich all forecasts with pair IDs, team names and seeds, and write them to a table."""
    tables = read_tables(spark, data_dir, "forecasts", "teams", "tourney_field")
    return Namespace.scratch(spark).store(
        PREDICTIONS, predictions.enrich_predictions(*tables)
    )


def predictions_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current season's forecasts for pairs of listed teams, with names and seeds."""
    forecasts, teams, field = read_tables(
        spark, data_dir, "forecasts", "teams", "tourney_field"
    )
    return predictions.predictions_listing(
        forecasts.filter(SEASONS.in_current), teams, field
    )


def first_round_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write this season's first-round predictions to a table and return them in bracket order."""
    forecasts, teams, field = read_tables(
        spark, data_dir, "forecasts", "teams", "tourney_field"
    )
    enriched = predictions.enrich_predictions(
        forecasts.filter(SEASONS.in_current), teams, field
    )
    first_round = Namespace.scratch(spark).store(
        FIRST_ROUND, predictions.first_round_table(enriched)
    )
    return predictions.in_bracket_order(first_round)


def matchup_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the current season's win probability for each distinct matchup request."""
    requests, *tables = read_tables(
        spark, data_dir, "matchup_requests", "forecasts", "teams"
    )
    return predictions.answer_requests(requests.distinct(), *tables, SEASONS.current)
