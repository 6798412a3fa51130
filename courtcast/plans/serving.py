"""Serve stored results as listings, lookup responses, catalog tables and a submission file."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from courtcast.functions import to_aliased_columns
from courtcast.operators import PAIR
from courtcast.operators.predictions import (
    asked_for,
    between_listed_teams,
    ordered_pairs,
    with_ordered_pair,
)
from courtcast.plans.evaluation import HOLDOUT_PREDICTIONS, METRICS
from courtcast.plans.features import FEATURE_TABLES
from courtcast.plans.prediction import FIRST_ROUND, PREDICTIONS, submission_file_name
from courtcast.seasons import CURRENT_STAGE, SEASONS, SeasonSplit
from courtcast.session import written
from courtcast.sources.manifest import BASE_TABLES, OPTIONAL_TABLES
from courtcast.sources.namespace import Namespace
from courtcast.sources.submission import write_submission_file
from courtcast.sources.tables import Tables

RESULT_TABLES = (HOLDOUT_PREDICTIONS, METRICS, PREDICTIONS, FIRST_ROUND)
PUBLISHED_TABLES = (*BASE_TABLES, *FEATURE_TABLES, *RESULT_TABLES)


def publish(
    namespace: Namespace,
    database: str,
    submission_folder: str,
    seasons: SeasonSplit = SEASONS,
    table_names: Sequence[str] = PUBLISHED_TABLES,
) -> str:
    """Register the tables in a catalog database, write the submission file and return its path.

    Republishing overwrites both the catalog entries and the file.
    """
    for name in table_names:
        if name not in OPTIONAL_TABLES or namespace.exists(name):
            namespace.register_table(name, database)
    path = f"{submission_folder}/{submission_file_name(CURRENT_STAGE, seasons)}"
    write_submission_file(namespace.read(PREDICTIONS), path)
    return path


def serve(
    namespace: Namespace,
    requests: DataFrame,
    source: Tables | None = None,
    seasons: SeasonSplit = SEASONS,
) -> DataFrame:
    """Return this season's stored predictions between known teams, plus a response per request.

    Each row's ``route`` is ``listing`` or ``lookup``. No pairs are rescored.
    """
    teams = (source or namespace).read("teams")
    predictions = between_listed_teams(
        namespace.read(PREDICTIONS).filter(seasons.in_current), teams
    )
    listing = predictions.selectExpr(
        "*",
        "'listing' AS route",
        "pair_id AS item_id",
        "team_a AS team1_id",
        "team_b AS team2_id",
    )
    keyed_requests = with_ordered_pair(requests.distinct(), seasons.current)
    # Materialize: Spark splits a join skewed by a hot pair only if it shuffles both sides itself.
    matched_predictions = written(ordered_pairs(asked_for(predictions, keyed_requests)))
    responses = keyed_requests.join(matched_predictions, PAIR, "left").selectExpr(
        "*", "'lookup' AS route", "string(request_id) AS item_id"
    )
    team_attr_exprs = {
        f"team{team_num}_{attr}": f"if(team1_id = team_a, team_{side}_{attr}, team_{other_side}_{attr})"
        for attr in ("name", "seed")
        for team_num, side, other_side in ("1ab", "2ba")
    }
    status_expr = """CASE WHEN team1_id IS NULL OR team2_id IS NULL THEN 'invalid'
                     WHEN pred IS NULL THEN 'not_found' ELSE 'ok' END"""
    return listing.unionByName(responses, allowMissingColumns=True).select(
        "route",
        "item_id",
        "league_id",
        "team1_id",
        "team2_id",
        *to_aliased_columns(
            status=status_expr,
            pred="if(team1_id = team_a, pred, 1 - pred)",
            **team_attr_exprs,
        ),
    )
