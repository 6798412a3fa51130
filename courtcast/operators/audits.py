"""Data quality checks and summary statistics. These only report issues and never fail a job."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from courtcast.functions import to_aliased_columns, quoted, text
from courtcast.functions.seeds import is_valid_berth
from courtcast.operators import LEAGUE_SEASON
from courtcast.operators.features import input_columns, with_split
from courtcast.operators.rankings import QUANTILE_ACCURACY
from courtcast.operators.skew import prevent_broadcast_if_large
from courtcast.seasons import SEASONS, SeasonSplit
from courtcast.sources.tables import Tables


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row and column counts, nulls in non-string columns and season range."""

    def profile_table(name: str, table: DataFrame) -> DataFrame:
        has_season = "season" in map(str.lower, table.columns)
        # Aggregating a constant would prevent aggregate pushdown to file statistics.
        season_agg = "{}(try_cast(season AS INT))" if has_season else "int(NULL)"
        non_string_cols = [
            quoted(column) for column, sql_type in table.dtypes if sql_type != "string"
        ]
        return table.selectExpr(
            f"{text(name)} AS table_name",
            "count(*) AS row_count",
            f"{len(table.columns)} AS column_count",
            " + ".join(["0L", *(f"count(*) - count({c})" for c in non_string_cols)])
            + " AS null_cells",
            *(f"{season_agg.format(func)} AS {func}_season" for func in ("min", "max")),
        )

    return reduce(
        DataFrame.unionByName, (profile_table(*item) for item in tables.items())
    )


def rows_per_season(table: DataFrame) -> DataFrame:
    """Return the row count for each season, ordered by season."""
    return (
        table.groupBy("season")
        .agg(*to_aliased_columns(row_count="count(*)"))
        .orderBy("season")
    )


def season_coverage(game_logs: Mapping[str, DataFrame]) -> DataFrame:
    """Count the games, leagues and teams in each season of each game log."""
    team_game_dfs = [
        games.selectExpr(
            f"{text(name)} AS table_name",
            *LEAGUE_SEASON,
            "explode(array(w_team_id, l_team_id)) AS team_id",
        )
        for name, games in game_logs.items()
    ]
    return (
        reduce(DataFrame.unionByName, team_game_dfs)
        .groupBy("table_name", *LEAGUE_SEASON, "team_id")
        .count()
        .groupBy("table_name", "season")
        .agg(
            *to_aliased_columns(
                row_count="sum(count) DIV 2",
                leagues="count(DISTINCT league_id)",
                team_count="count(DISTINCT team_id)",
            )
        )
        .orderBy("table_name", "season")
    )


def compute_class_balance(
    matchups: DataFrame, seasons: SeasonSplit = SEASONS
) -> DataFrame:
    """Return the row count, season range and mean label per non-empty split, plus an ``all`` row."""
    splits = with_split(matchups, seasons).selectExpr(
        "explode(array(split_name, 'all')) AS split_name", "season", "team1_won"
    )
    return splits.groupBy("split_name").agg(
        *to_aliased_columns(
            row_count="count(*)",
            min_season="min(season)",
            max_season="max(season)",
            mean_label="avg(team1_won)",
        )
    )


def null_audit(table: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count nulls in each column that has any, in a single scan, optionally grouped by ``keys``."""
    columns = [column for column in table.columns if column not in keys]
    null_counts_expr = _column_stats_expr(
        columns, "column_name", null_count="count(*) - count({})"
    )
    return (
        table.groupBy(*keys)
        .agg(*to_aliased_columns(row_count="count(*)", counts=null_counts_expr))
        .selectExpr("*", "filter(counts, entry -> entry.null_count > 0) AS gaps")
        .selectExpr(
            *keys,
            "inline(gaps)",
            "bigint(size(gaps)) AS columns_with_nulls",
            "row_count",
        )
    )


def null_audit_by_season(table: DataFrame) -> DataFrame:
    """Run ``null_audit`` per season, ordered by season and descending null count."""
    return null_audit(table, ["season"]).orderBy(
        "season", desc("null_count"), "column_name"
    )


def summarise_features(pairs: DataFrame, prefix: str = "diff_") -> DataFrame:
    """Return count, mean, sample standard deviation and range for each feature with ``prefix``."""
    summary_expr = _column_stats_expr(
        input_columns(pairs, prefix),
        "feature",
        value_count="count({})",
        mean_value="avg({})",
        stddev_value="stddev_samp({})",
        min_value="double(min({}))",
        max_value="double(max({}))",
    )
    return pairs.agg(*to_aliased_columns(summary=summary_expr)).selectExpr(
        "inline(summary)"
    )


def compute_feature_quantiles(
    datasets: Mapping[str, DataFrame], prefix: str = "diff_"
) -> DataFrame:
    """Return each feature's approximate 5th, 50th and 95th percentiles for comparing datasets."""

    def compute_quantiles(name: str, pairs: DataFrame) -> DataFrame:
        quantiles_expr = _column_stats_expr(
            input_columns(pairs, prefix),
            "feature",
            value_count="count({})",
            at=f"percentile_approx(double({{}}), array(0.05, 0.5, 0.95), {QUANTILE_ACCURACY})",
        )
        return pairs.agg(*to_aliased_columns(estimates=quantiles_expr)).selectExpr(
            f"{text(name)} AS dataset", "inline(estimates)"
        )

    return (
        reduce(
            DataFrame.unionByName,
            (compute_quantiles(*item) for item in datasets.items()),
        )
        .filter("value_count > 0")
        .selectExpr(
            "dataset",
            "feature",
            "value_count",
            "at[0] AS p05",
            "at[1] AS p50",
            "at[2] AS p95",
        )
    )


def source_checks(tables: Tables) -> DataFrame:
    """Count duplicate, inconsistent and unmatched rows in the source tables, one row per check.

    Rows are pre-aggregated on the checked columns before any join, which reduces duplicates and
    hot keys to one row each.
    """
    teams, field, games = map(tables.read, ["teams", "tourney_field", "season_games"])
    teams = prevent_broadcast_if_large(teams)
    field = prevent_broadcast_if_large(field)
    checks = [
        _count_check_failures(
            _aggregate_by_game_id(games, tables.read("box_scores")),
            repeated_game=("games", "greatest(games - 1, 0)"),
            missing_score=_build_group_check(
                "games", "w_score IS NULL OR l_score IS NULL"
            ),
            winner_not_ahead=_build_group_check("games", "w_score <= l_score"),
            bad_venue=_build_group_check("games", "good_venue IS NOT TRUE"),
            box_without_game=_build_group_check("boxes", "games IS NULL"),
            box_score_mismatch=_build_group_check(
                "boxes", "w_points != w_score OR l_points != l_score"
            ),
        ),
        _count_check_failures(
            _count_games_by_matchup(games, teams, []),
            unknown_team=_build_group_check("count", "NOT both_known"),
        ),
        _count_check_failures(
            field.selectExpr("berth", "1L AS count"),
            invalid_berth=_build_group_check("count", f"NOT {is_valid_berth('berth')}"),
        ),
        _count_check_failures(
            _count_games_by_matchup(tables.read("tourney_games"), field, LEAGUE_SEASON),
            team_not_drawn=_build_group_check("count", "NOT both_known"),
        ),
    ]
    if tables.exists("team_rankings"):
        ranking_counts = tables.read("team_rankings").groupBy("team_id").count()
        ranking_counts = ranking_counts.join(
            teams.selectExpr("team_id", "true AS known"), "team_id", "left"
        )
        checks.append(
            _count_check_failures(
                ranking_counts,
                unknown_ranked_team=_build_group_check("count", "known IS NULL"),
            )
        )
    return reduce(DataFrame.unionByName, checks)


def _column_stats_expr(
    columns: Sequence[str], name_field: str, **aggregates: str
) -> str:
    """Build SQL for an array of structs, each holding a column's name and its aggregates.

    ``{}`` in an aggregate is a placeholder for the column.
    """

    def build_struct_expr(column: str) -> str:
        agg_exprs = (
            f"{sql.format(quoted(column))} AS `{name}`"
            for name, sql in aggregates.items()
        )
        return f"struct({text(column)} AS {name_field}, {', '.join(agg_exprs)})"

    return f"array({', '.join(map(build_struct_expr, columns))})"


def _count_games_by_matchup(
    games: DataFrame, teams: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Count games per winner and loser, and flag whether both are in ``teams`` within ``scope``."""
    matchup_counts = games.groupBy(*scope, "w_team_id", "l_team_id").count()
    for side in "wl":
        known_teams = teams.selectExpr(
            *scope, f"team_id AS {side}_team_id", f"true AS {side}_known"
        )
        matchup_counts = matchup_counts.join(
            known_teams, [*scope, f"{side}_team_id"], "left"
        )
    return matchup_counts.selectExpr(
        "count", "coalesce(w_known AND l_known, false) AS both_known"
    )


def _aggregate_by_game_id(games: DataFrame, box_scores: DataFrame) -> DataFrame:
    """Merge results and box scores into one row per game, with the row count from each table.

    Rows in a table that share a ``game_id`` are assumed to be exact duplicates.
    """
    results = games.selectExpr(
        "game_id",
        "1 AS games",
        "w_score",
        "l_score",
        "w_loc IN ('H', 'A', 'N') AS good_venue",
    )
    points_exprs = (
        f"2L * {side}_fgm + {side}_fgm3 + {side}_ftm AS {side}_points" for side in "wl"
    )
    box_points = box_scores.selectExpr("game_id", "1 AS boxes", *points_exprs)
    max_exprs = {
        c: f"max({c})"
        for c in ("w_score", "l_score", "good_venue", "w_points", "l_points")
    }
    return (
        results.unionByName(box_points, allowMissingColumns=True)
        .groupBy("game_id")
        .agg(*to_aliased_columns(games="sum(games)", boxes="sum(boxes)", **max_exprs))
    )


def _build_group_check(count_col: str, failure_condition: str) -> tuple[str, str]:
    """Build SQL for the checked and failed row counts of a group that passes or fails as a whole."""
    return count_col, f"if({failure_condition}, {count_col}, 0)"


def _count_check_failures(
    group_counts: DataFrame, **checks: tuple[str, str]
) -> DataFrame:
    """Return the total rows checked and failed, one row per check.

    Each check is a (rows checked, rows failed) pair of SQL expressions over ``group_counts``.
    """
    totals_sql = ", ".join(
        f"struct('{name}' AS check_name, coalesce(sum({checked}), 0) AS rows_checked,"
        f" coalesce(sum({failed}), 0) AS rows_failed)"
        for name, (checked, failed) in checks.items()
    )
    return group_counts.agg(
        *to_aliased_columns(totals=f"array({totals_sql})")
    ).selectExpr("inline(totals)")
