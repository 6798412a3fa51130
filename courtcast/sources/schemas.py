"""Base table schemas, defined as mappings from column name to SQL type.

``w_`` columns describe the winner of a game and ``l_`` columns the loser.
"""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Field goals, three-pointers and free throws (made, attempted), offensive and defensive rebounds,
# assists, turnovers, steals, blocks and fouls.
BOX_STATS = (
    "fgm",
    "fga",
    "fgm3",
    "fga3",
    "ftm",
    "fta",
    "or",
    "dr",
    "ast",
    "to",
    "stl",
    "blk",
    "pf",
)

GAME_SCHEMA = {
    "game_id": "BIGINT",
    "league_id": "BIGINT",
    "season": "INT",
    "day_num": "INT",
    "w_team_id": "BIGINT",
    "w_score": "INT",
    "l_team_id": "BIGINT",
    "l_score": "INT",
    "w_loc": "STRING",
    "num_ot": "INT",
}

SCHEMAS: dict[str, dict[str, str]] = {
    "teams": {
        "team_id": "BIGINT",
        "league_id": "BIGINT",
        "team_name": "STRING",
        "first_season": "INT",
        "last_season": "INT",
    },
    "season_games": GAME_SCHEMA | {"loaded_at": "TIMESTAMP"},
    "box_scores": {
        "game_id": "BIGINT",
        "league_id": "BIGINT",
        "season": "INT",
        "day_num": "INT",
        "w_team_id": "BIGINT",
        "l_team_id": "BIGINT",
        **{f"{side}_{stat}": "INT" for side in "wl" for stat in BOX_STATS},
    },
    "tourney_games": GAME_SCHEMA,
    "tourney_field": {
        "league_id": "BIGINT",
        "season": "INT",
        "berth": "STRING",
        "team_id": "BIGINT",
    },
    "team_rankings": {
        "league_id": "BIGINT",
        "season": "INT",
        "ranking_day": "INT",
        "system_name": "STRING",
        "team_id": "BIGINT",
        "ordinal_rank": "INT",
    },
    "pair_list": {
        "pair_id": "STRING",
        "league_id": "BIGINT",
        "stage": "INT",
        "pred": "DOUBLE",
    },
    "forecasts": {
        "league_id": "BIGINT",
        "season": "INT",
        "team_a": "BIGINT",
        "team_b": "BIGINT",
        "pred": "DOUBLE",
    },
    "matchup_requests": {
        "request_id": "BIGINT",
        "requested_at": "TIMESTAMP",
        "league_id": "BIGINT",
        "team1_id": "BIGINT",
        "team2_id": "BIGINT",
    },
    "result_feed": {
        "line_id": "BIGINT",
        "received_at": "TIMESTAMP",
        "raw_line": "STRING",
    },
    "past_trials": {
        "run_id": "STRING",
        "experiment_name": "STRING",
        "model_type": "STRING",
        "params": "STRING",
        "val_log_loss": "DOUBLE",
        "val_accuracy": "DOUBLE",
        "val_brier": "DOUBLE",
        "train_log_loss": "DOUBLE",
    },
    "past_evaluations": {
        "eval_id": "BIGINT",
        "experiment_name": "STRING",
        "model_name": "STRING",
        "holdout_season": "INT",
        "eval_date": "DATE",
        "metric": "STRING",
        "model_value": "DOUBLE",
        "berth_baseline": "DOUBLE",
        "random_baseline": "DOUBLE",
    },
    "bracket_picks": {
        "entry_id": "BIGINT",
        "league_id": "BIGINT",
        "season": "INT",
        "round_no": "INT",
        "winner_id": "BIGINT",
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format a schema as a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


def arrow_schema(columns: Mapping[str, str]) -> pa.Schema:
    """Build the equivalent Arrow schema for record batches passed to Spark."""
    return to_arrow_schema(StructType.fromDDL(to_ddl(columns)))
