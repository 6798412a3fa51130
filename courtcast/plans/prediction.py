"""Score the requested pairs with a registered model and publish the results."""

from pyspark.sql import DataFrame

from courtcast.functions import to_aliased_columns
from courtcast.models.registry import CHAMPION, ModelRegistry
from courtcast.models.scoring import score
from courtcast.operators import PAIR, TEAM_SEASON, brackets
from courtcast.operators.features import scoring_features, with_pair_features
from courtcast.operators.metrics import forecast_metrics, scored_games
from courtcast.operators.pairs import distinct_teams, requested_pairs
from courtcast.operators.predictions import (
    enrich_predictions,
    first_round_pairs,
    first_round_table,
    ordered_pairs,
    prediction_stats,
)
from courtcast.operators.skew import prefilter_by_keys, prevent_broadcast_if_large
from courtcast.plans import write_tables_in_parallel
from courtcast.plans.features import SCORING_FEATURES, TEAM_FEATURES
from courtcast.plans.results import GAMES, leagues_changed_since, refresh_team_features
from courtcast.seasons import CURRENT_STAGE, PAST_STAGE, SEASONS, SeasonSplit
from courtcast.session import written
from courtcast.sources.namespace import Namespace
from courtcast.sources.submission import write_submission, write_submission_file
from courtcast.sources.tables import Tables

PREDICTIONS = "predictions"
PAST_PREDICTIONS = "past_predictions"
FIRST_ROUND = "first_round"
BRACKET_FORECASTS = "bracket_forecasts"
BRACKETS = "brackets"
ADVANCE_ODDS = "advance_odds"

_LEAGUE_KEYS = ["league_id"]


def submission_folder(namespace: Namespace, stage: int = CURRENT_STAGE) -> str:
    """Return the export directory for a stage's submission."""
    return namespace.path("exports", f"submission_stage{stage}")


def submission_file_name(stage: int, seasons: SeasonSplit = SEASONS) -> str:
    """Return the file name for a stage's single-file submission."""
    return f"submission_stage{stage}_{seasons.current}.csv"


def publish_predictions(
    namespace: Namespace,
    source: Tables | None = None,
    seasons: SeasonSplit = SEASONS,
    model_alias: str = CHAMPION,
    single_file: bool = False,
) -> DataFrame:
    """Score the current stage's pairs, including unknown teams, and return the stored table.

    The submission, first-round table and report are all derived from that table, so they stay
    consistent with it and the model runs only once.
    """
    source = source or namespace
    predictions = namespace.store(
        PREDICTIONS,
        _predict(namespace, namespace.read(SCORING_FEATURES), source, model_alias),
    )
    _publish_derived_outputs(namespace, predictions, seasons, single_file)
    return predictions


def refresh_predictions(
    namespace: Namespace,
    source: Tables | None = None,
    seasons: SeasonSplit = SEASONS,
    model_alias: str = CHAMPION,
    single_file: bool = False,
) -> DataFrame:
    """Incrementally refresh predictions from newly merged results; return the rescored leagues.

    The model is not retrained, and other leagues are unchanged. The predictions table records the
    last processed merge, so a rerun only completes an interrupted run.
    """
    source = source or namespace
    refresh_team_features(namespace, source)
    games_batch_id = namespace.last_commit(GAMES).batch_id
    changed_leagues = leagues_changed_since(
        namespace, namespace.last_commit(PREDICTIONS).batch_id or 0
    )
    if not changed_leagues.isEmpty():
        pair_list = prefilter_by_keys(
            source.read("pair_list"), changed_leagues, _LEAGUE_KEYS
        )
        pairs = scoring_features(
            pair_list, namespace.read_near(TEAM_FEATURES, changed_leagues)
        )
        _replace_leagues(namespace, SCORING_FEATURES, pairs, requested_pairs(pair_list))
        pairs = prefilter_by_keys(
            namespace.read_near(SCORING_FEATURES, changed_leagues),
            changed_leagues,
            _LEAGUE_KEYS,
        )
        predictions = _predict(namespace, pairs, source, model_alias)
        current_pairs = pairs.filter(f"stage = {CURRENT_STAGE}")
        _replace_leagues(
            namespace, PREDICTIONS, predictions, current_pairs, games_batch_id
        )
    _publish_derived_outputs(
        namespace, namespace.read(PREDICTIONS), seasons, single_file
    )
    return changed_leagues


def publish_past_submission(
    namespace: Namespace,
    source: Tables | None = None,
    model_alias: str = CHAMPION,
    single_file: bool = False,
    seasons: SeasonSplit = SEASONS,
) -> DataFrame:
    """Export the submission for past seasons and evaluate it per season against actual results.

    Training seasons are evaluated too, so their metrics are optimistically biased.
    """
    pairs = namespace.read(SCORING_FEATURES)
    predictions = namespace.store(
        PAST_PREDICTIONS, _score_stage(namespace, pairs, PAST_STAGE, model_alias)
    )
    _export_submission(namespace, predictions, PAST_STAGE, seasons, single_file)
    # Only canonically ordered ids match a game. Deduplicate, as an id may recur with leading zeros.
    deduplicated = (
        predictions.filter("team_a < team_b")
        .groupBy(*PAIR)
        .agg(*to_aliased_columns(pred="max(pred)"))
    )
    games = scored_games((source or namespace).read("tourney_games"), deduplicated)
    return (
        prediction_stats(predictions, ["season"])
        .join(forecast_metrics(games, ["season"]), "season", "left")
        .selectExpr(
            "season",
            "pairs",
            "mean_pred",
            "coalesce(games, 0) AS games",
            "brier_score",
            "log_loss",
        )
    )


def publish_brackets(
    namespace: Namespace,
    source: Tables | None = None,
    seasons: SeasonSplit = SEASONS,
    model_alias: str = CHAMPION,
) -> DataFrame:
    """Simulate the current brackets from a model's probabilities and return their summary.

    Scores every possible matchup, whether requested or not. Writes those probabilities, each
    bracket as a nested record, and each team's probability of advancing past each round.
    """
    source = source or namespace
    entrants = written(
        brackets.get_entrants(source.read("tourney_field").filter(seasons.in_current))
    )
    team_features = namespace.read(TEAM_FEATURES).filter(seasons.in_current)
    team_features = team_features.join(
        prevent_broadcast_if_large(entrants), TEAM_SEASON, "semi"
    )
    pairs = with_pair_features(brackets.get_possible_matchups(entrants), team_features)
    predictions = score(ModelRegistry(namespace).load(model_alias), pairs, PAIR, "pred")
    forecasts = namespace.store(BRACKET_FORECASTS, predictions)
    materialized_brackets = brackets.materialize_brackets(entrants, forecasts)
    games = brackets.simulate_brackets(entrants, forecasts, materialized_brackets)
    write_tables_in_parallel(
        namespace,
        {
            BRACKETS: lambda: brackets.build_nested_brackets(
                games, source.read("teams")
            ),
            ADVANCE_ODDS: lambda: brackets.advance_odds(
                entrants, forecasts, materialized_brackets
            ),
        },
    )
    return brackets.bracket_summary(namespace.read(BRACKETS))


def _replace_leagues(
    namespace: Namespace,
    table_name: str,
    updates: DataFrame,
    pairs: DataFrame,
    batch_id: int | None = None,
) -> None:
    """Merge ``updates`` by league, reading league ids from the much cheaper upstream ``pairs``."""
    leagues = written(pairs.select(*_LEAGUE_KEYS).distinct())
    partitioning = namespace.by_league()
    namespace.merge(
        table_name,
        updates,
        _LEAGUE_KEYS,
        leagues,
        batch_id,
        partitioning,
        within_cleared=True,
    )


def _score_stage(
    namespace: Namespace, pairs: DataFrame, stage: int, model_alias: str
) -> DataFrame:
    model = ModelRegistry(namespace).load(model_alias)
    return score(model, pairs.filter(f"stage = {stage}"), ["pair_id", *PAIR], "pred")


def _predict(
    namespace: Namespace, pairs: DataFrame, source: Tables, model_alias: str
) -> DataFrame:
    predictions = _score_stage(namespace, pairs, CURRENT_STAGE, model_alias)
    teams = source.read("teams")
    tourney_field = source.read("tourney_field")
    return enrich_predictions(
        predictions,
        teams,
        tourney_field,
        pairs=pairs.filter(f"stage = {CURRENT_STAGE}"),
    )


def _publish_derived_outputs(
    namespace: Namespace,
    predictions: DataFrame,
    seasons: SeasonSplit,
    single_file: bool,
) -> None:
    _export_submission(namespace, predictions, CURRENT_STAGE, seasons, single_file)
    first_round = ordered_pairs(
        first_round_pairs(predictions.filter(seasons.in_current))
    )
    write_tables_in_parallel(
        namespace,
        {
            FIRST_ROUND: lambda: first_round_table(first_round),
            "report_predictions": lambda: _prediction_report(predictions),
        },
    )


def _export_submission(
    namespace: Namespace,
    predictions: DataFrame,
    stage: int,
    seasons: SeasonSplit,
    single_file: bool,
) -> None:
    if single_file:
        file_name = submission_file_name(stage, seasons)
        write_submission_file(predictions, namespace.path("exports", file_name))
    else:
        write_submission(predictions, submission_folder(namespace, stage))


def _prediction_report(predictions: DataFrame) -> DataFrame:
    team_counts = (
        distinct_teams(predictions)
        .groupBy("season")
        .agg(*to_aliased_columns(teams="count(*)"))
    )
    return prediction_stats(predictions, ["season"]).join(team_counts, "season")
