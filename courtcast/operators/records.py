"""Team-season aggregates: win-loss records, away records and box score averages.

All use partial aggregation, so hot keys do not cause skew. ``season_records`` and ``away_record``
support both batch and streaming DataFrames.
"""

from pyspark.sql import DataFrame

from courtcast.functions import to_aliased_columns
from courtcast.operators import LEAGUE_SEASON, TEAM_SEASON
from courtcast.operators.form import FORM_WINDOW_SIZE, GAME_RECENCY_RANK
from courtcast.operators.games import explode_by_team, team_game_log
from courtcast.sources.schemas import BOX_STATS


def _per_game_mean_expr(value: str) -> str:
    """Build SQL for the per-game mean of ``value``, weighting win and loss means by game count.

    This imputes nulls with the team's mean in games with the same outcome, or with 0 if there
    is none. Without nulls this is the plain mean.
    """
    win_total = f"coalesce(avg(if(won = 1, {value}, NULL)), 0) * sum(won)"
    loss_total = f"coalesce(avg(if(won = 0, {value}, NULL)), 0) * sum(1 - won)"
    return f"({win_total} + {loss_total}) / count(*)"


def _safe_ratio_expr(numerator: str, denominator: str, default: int) -> str:
    return f"if({denominator} > 0, {numerator} / {denominator}, {default})"


_RECORD_AGGS = {
    "wins": "sum(won)",
    "losses": "sum(1 - won)",
    "games": "count(*)",
    "win_pct": "sum(won) / count(*)",
    "avg_pts_scored": _per_game_mean_expr("pts_scored"),
    "avg_pts_allowed": _per_game_mean_expr("pts_allowed"),
    "avg_margin": _per_game_mean_expr("bigint(pts_scored) - pts_allowed"),
}

_AWAY_RECORD_AGGS = {
    "away_wins": "count_if(venue = 'A' AND won = 1)",
    "away_games": "count_if(venue = 'A')",
    "away_win_pct": "avg(if(venue = 'A', won, NULL))",
}


def season_records(games: DataFrame, with_away: bool = False) -> DataFrame:
    """Compute wins, losses and scoring averages per team and season, without deduplicating games.

    ``with_away`` adds the ``away_record`` columns in the same pass; ``away_win_pct`` is null for a
    team with no away games.
    """
    aggs = _RECORD_AGGS | _AWAY_RECORD_AGGS if with_away else _RECORD_AGGS
    return team_game_log(games).groupBy(*TEAM_SEASON).agg(*to_aliased_columns(**aggs))


def records_and_form(
    games: DataFrame, window_size: int = FORM_WINDOW_SIZE
) -> DataFrame:
    """Compute season records, away records and ``final_form`` with one scan and one shuffle.

    Games are repartitioned before being exploded by team. Each league-season is therefore sorted in
    a single task, so use this only for leagues that are known not to be skewed.
    """
    form_agg = {
        f"last{window_size}_win_pct": f"avg(if(age <= {window_size}, won, NULL))"
    }
    ranked_games = team_game_log(games.repartition(*LEAGUE_SEASON)).selectExpr(
        "*", f"{GAME_RECENCY_RANK} AS age"
    )
    return ranked_games.groupBy(*TEAM_SEASON).agg(
        *to_aliased_columns(**_RECORD_AGGS, **_AWAY_RECORD_AGGS, **form_agg)
    )


def away_record(games: DataFrame) -> DataFrame:
    """Compute away wins, games and win rate for teams with away games, excluding neutral sites."""
    away_games = team_game_log(games).filter("venue = 'A'")
    return away_games.groupBy(*TEAM_SEASON).agg(
        *to_aliased_columns(**_AWAY_RECORD_AGGS)
    )


def box_score_averages(box_scores: DataFrame) -> DataFrame:
    """Compute the per-game mean of each box score statistic by team and season.

    Nulls are imputed as in ``season_records``.
    """
    team_stats = explode_by_team(
        box_scores, **{stat: (f"w_{stat}", f"l_{stat}") for stat in BOX_STATS}
    )
    means = {f"avg_{stat}": _per_game_mean_expr(f"`{stat}`") for stat in BOX_STATS}
    return team_stats.groupBy(*TEAM_SEASON).agg(
        *to_aliased_columns(detail_games="count(*)", **means)
    )


def with_efficiency_ratios(averages: DataFrame) -> DataFrame:
    """Add shooting percentages, assist-to-turnover ratio and rebounds to ``box_score_averages``.

    Ratios use season means. Percentages are 0 with no attempts; the ratio is 1 with no turnovers.
    """
    return averages.select(
        "*",
        *to_aliased_columns(
            fg_pct=_safe_ratio_expr("avg_fgm", "avg_fga", default=0),
            fg3_pct=_safe_ratio_expr("avg_fgm3", "avg_fga3", default=0),
            ft_pct=_safe_ratio_expr("avg_ftm", "avg_fta", default=0),
            ast_to_ratio=_safe_ratio_expr("avg_ast", "avg_to", default=1),
            total_rebounds="avg_or + avg_dr",
        ),
    )
