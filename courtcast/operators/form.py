"""Recent form: a team's win rate over its latest games in a season.

Games are ordered by day, then id, regardless of input order. Duplicates count as separate games.
"""

from pyspark.sql import DataFrame

from courtcast.functions import to_aliased_columns
from courtcast.operators import TEAM_SEASON
from courtcast.operators.games import explode_by_team
from courtcast.operators.skew import (
    max_task_rows,
    with_sliced_row_numbers,
    split_hot_keys,
)

FORM_WINDOW_SIZE = 10

_TEAM_KEYS_SQL = ", ".join(TEAM_SEASON)

# 1 for a team's last game of a season, 2 for the one before, and so on.
GAME_RECENCY_RANK = f"row_number() OVER (PARTITION BY {_TEAM_KEYS_SQL} ORDER BY day_num DESC, game_id DESC)"


def team_results(games: DataFrame) -> DataFrame:
    """Return one row per team and game with only the keys, game day and outcome."""
    return explode_by_team(games).select(*TEAM_SEASON, "day_num", "game_id", "won")


def latest_results(
    results: DataFrame, window_size: int = FORM_WINDOW_SIZE
) -> DataFrame:
    """Return the latest ``window_size`` rows of ``team_results`` per team and season.

    Spark applies the limit in each task before the shuffle, so a hot key shuffles few rows.
    """
    return (
        results.selectExpr("*", f"{GAME_RECENCY_RANK} AS age")
        .filter(f"age <= {window_size}")
        .drop("age")
    )


def final_form(games: DataFrame, window_size: int = FORM_WINDOW_SIZE) -> DataFrame:
    """Compute each team's win rate in a season's last ``window_size`` games, or all if fewer."""
    latest = latest_results(team_results(games), window_size)
    return latest.groupBy(*TEAM_SEASON).agg(
        *to_aliased_columns(**{f"last{window_size}_win_pct": "avg(won)"})
    )


def rolling_form(games: DataFrame, window_size: int = FORM_WINDOW_SIZE) -> DataFrame:
    """Compute rolling wins and win rate over a team's ``window_size`` games ending at each game."""
    non_skewed, skewed = split_hot_keys(team_results(games), TEAM_SEASON)
    window = f"PARTITION BY {_TEAM_KEYS_SQL} ORDER BY day_num, game_id"
    form = _with_rolling_wins(
        non_skewed, f"row_number() OVER ({window})", window, window_size
    )
    if skewed is not None:
        form = form.unionByName(
            _rolling_form_in_blocks(skewed, window_size).select(*form.columns)
        )
    return form.selectExpr(
        *TEAM_SEASON,
        "int(game_no) AS game_no",
        "game_id",
        "day_num",
        "won",
        "recent_wins",
        f"least(game_no, {window_size}) AS recent_games",
        f"recent_wins / least(game_no, {window_size}) AS recent_form",
    )


def _with_rolling_wins(
    results: DataFrame, game_no: str, window: str, window_size: int
) -> DataFrame:
    recent_wins = f"sum(won) OVER ({window} ROWS {window_size - 1} PRECEDING)"
    return results.select(
        "*", *to_aliased_columns(game_no=f"bigint({game_no})", recent_wins=recent_wins)
    )


def _rolling_form_in_blocks(results: DataFrame, window_size: int) -> DataFrame:
    """Compute rolling wins for hot keys in blocks that overlap by ``window_size - 1`` games."""
    block_size = max(max_task_rows(results) // 2, window_size)
    primary_block = f"position DIV {block_size}"
    last_block = f"(position + {window_size - 1}) DIV {block_size}"
    blocks = with_sliced_row_numbers(
        results, TEAM_SEASON, ["day_num", "game_id"]
    ).selectExpr("*", f"explode(sequence({primary_block}, {last_block})) AS block")
    window = f"PARTITION BY {_TEAM_KEYS_SQL}, block ORDER BY position"
    return _with_rolling_wins(blocks, "position", window, window_size).filter(
        f"block = {primary_block}"
    )
