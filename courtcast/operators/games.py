"""Reshape games into one row per team or one row per ordered pair."""

from pyspark.sql import DataFrame

from courtcast.functions import to_aliased_columns

MATCHUP_COLUMNS = ["game_id", "league_id", "season", "team_a", "team_b", "team1_won"]


def explode_by_team(games: DataFrame, **columns: tuple[str, str]) -> DataFrame:
    """Explode each game into two rows with ``team_id``, ``opponent_id`` and ``won``, in one scan.

    ``columns`` maps each additional column name to a (winner, loser) tuple of SQL expressions.
    """

    def build_side_exprs(**exprs: tuple[str, str]) -> list[str]:
        return [
            f"if(won = 1, {win}, {loss}) AS `{name}`"
            for name, (win, loss) in exprs.items()
        ]

    return games.selectExpr("*", "explode(array(1, 0)) AS won").selectExpr(
        "game_id",
        "league_id",
        "season",
        "day_num",
        *build_side_exprs(
            team_id=("w_team_id", "l_team_id"), opponent_id=("l_team_id", "w_team_id")
        ),
        "won",
        *build_side_exprs(**columns),
    )


def team_game_log(games: DataFrame) -> DataFrame:
    """Return one row per team and game with that team's points scored, points allowed and venue.

    The recorded winner is used regardless of the scores. Any venue but exactly H or A is neutral.
    """
    return explode_by_team(
        games,
        pts_scored=("w_score", "l_score"),
        pts_allowed=("l_score", "w_score"),
        venue=(
            "CASE w_loc WHEN 'H' THEN 'H' WHEN 'A' THEN 'A' ELSE 'N' END",
            "CASE w_loc WHEN 'H' THEN 'A' WHEN 'A' THEN 'H' ELSE 'N' END",
        ),
    )


def canonical_matchups(games: DataFrame) -> DataFrame:
    """Return each game with the lower id as ``team_a``, so team order does not leak the label.

    The label ``team1_won``, like every probability in this library, refers to ``team_a``.
    """
    return games.select(
        "game_id",
        "league_id",
        "season",
        *to_aliased_columns(
            team_a="least(w_team_id, l_team_id)",
            team_b="greatest(w_team_id, l_team_id)",
            team1_won="int(w_team_id <= l_team_id)",
        ),
    )
