"""Feature engineering: team-season features and the matchup features derived from them."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from courtcast.functions import to_aliased_columns
from courtcast.operators import LEAGUE_SEASON, TEAM_SEASON
from courtcast.operators.elo import compute_split_elo_ratings, split_skewed_leagues
from courtcast.operators.field import parse_seeds
from courtcast.operators.form import final_form
from courtcast.operators.games import canonical_matchups
from courtcast.operators.pairs import requested_pairs
from courtcast.operators.rankings import ranking_consensus
from courtcast.operators.records import (
    box_score_averages,
    records_and_form,
    season_records,
    with_efficiency_ratios,
)
from courtcast.operators.skew import (
    max_task_rows,
    prefilter_by_keys,
    prevent_broadcast_if_large,
    spread,
    estimate_num_tasks,
)
from courtcast.seasons import SEASONS, SeasonSplit
from courtcast.session import written
from courtcast.sources.tables import records_to_dataframe

# Team feature columns, in model input order.
RECORD_FEATURES = [
    "wins",
    "losses",
    "games",
    "win_pct",
    "avg_pts_scored",
    "avg_pts_allowed",
    "avg_margin",
    "away_win_pct",
]
BOX_FEATURES = [
    "fg_pct",
    "fg3_pct",
    "ft_pct",
    "avg_or",
    "avg_dr",
    "total_rebounds",
    "avg_ast",
    "avg_to",
    "ast_to_ratio",
    "avg_stl",
    "avg_blk",
    "avg_pf",
]
STANDING_FEATURES = ["elo_rating", "last10_win_pct", "seed_num"]
RANKING_FEATURES = ["avg_rank", "best_rank", "rank_count"]

TEAM_LABELS = [*TEAM_SEASON, "seed", "seed_region"]
INPUT_PREFIXES = ("a_", "b_", "diff_")

# Team limit for the season-level join, which scans every team in the league-season for each pair.
MAX_SEARCHED_TEAMS = 512


class JoinSizeStats(NamedTuple):
    """Statistics from one pass over the pair and team join keys: the number of ``tasks`` needed,
    any oversized league-seasons (``crowded``), and the seasons that have pairs.
    """

    tasks: int
    crowded: DataFrame | None
    paired_seasons: list[int]


def team_season_features(
    games: DataFrame,
    box_scores: DataFrame,
    seeds: DataFrame,
    rankings: DataFrame | None = None,
    fill: bool = True,
) -> DataFrame:
    """Build 26 features (23 without rankings) for every team with a regular-season game.

    Each source is aggregated to one row per team and season first, so the joins share one key and
    cannot be skewed. ``fill`` replaces numeric nulls with 0; audits use the unfilled table.
    """
    non_skewed, skewed = split_skewed_leagues(games)
    sources = [
        with_efficiency_ratios(box_score_averages(box_scores)),
        compute_split_elo_ratings(non_skewed, skewed),
        parse_seeds(prevent_broadcast_if_large(seeds)),
    ]
    feature_names = [*RECORD_FEATURES, *BOX_FEATURES, *STANDING_FEATURES]
    if rankings is not None:
        sources.append(ranking_consensus(rankings))
        feature_names += RANKING_FEATURES
    df = records_and_form(non_skewed)
    if skewed is not None:
        records = season_records(skewed, with_away=True)
        df = df.unionByName(records.join(final_form(skewed), TEAM_SEASON))
    for source in sources:
        df = df.join(source, TEAM_SEASON, "left")
    df = df.selectExpr(*TEAM_LABELS, *feature_names)
    return fill_numeric_nulls(df) if fill else df


def fill_numeric_nulls(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace numeric nulls with 0, leaving string columns unchanged."""
    return df.fillna(0, columns)


def zero_non_null_features(team_features: DataFrame) -> DataFrame:
    """Set non-null features to 0, keeping only the null pattern, which is cheap to shuffle."""
    columns = team_features.columns
    return team_features.selectExpr(
        *(
            x if x in TEAM_LABELS else f"if({x} IS NULL, NULL, 0) AS {x}"
            for x in columns
        )
    )


def with_differences(pairs: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add ``diff_x = a_x - b_x`` for each feature, treating nulls as 0."""
    return pairs.selectExpr(
        "*",
        *(f"coalesce(a_{x}, 0L) - coalesce(b_{x}, 0L) AS diff_{x}" for x in features),
    )


def with_pair_features(
    pairs: DataFrame,
    team_features: DataFrame,
    fill: bool = True,
    sizes: JoinSizeStats | None = None,
) -> DataFrame:
    """Add three columns per feature: the ``team_a`` and ``team_b`` values and their difference.

    Training and scoring share this function to prevent training-serving skew. Features come from
    the pair's league and season, and a pair is kept even if a team has no features.
    """
    features = [column for column in team_features.columns if column not in TEAM_LABELS]
    joined = with_team_columns(pairs, team_features, features, sizes=sizes)
    added_columns = [f"{side}_{x}" for side in "ab" for x in features]
    return with_differences(
        fill_numeric_nulls(joined, added_columns) if fill else joined, features
    )


def with_team_columns(
    pairs: DataFrame,
    teams: DataFrame,
    columns: Sequence[str],
    sized_by: DataFrame | None = None,
    sizes: JoinSizeStats | None = None,
) -> DataFrame:
    """Left-join ``columns`` from a team-season table as ``a_x`` and ``b_x``, null if unmatched.

    Pairs are shuffled once, before the join widens them. This co-locates each league-season, so
    repeated team values compress well on write. League-seasons with too many teams or pairs fall
    back to a team-level join. If given, ``sized_by`` is counted instead of ``pairs``: it has the
    same keys but is cheaper to compute. Passing precomputed ``sizes`` skips the count.
    """
    num_partitions, skewed_keys, _ = sizes or _measure_seasons(sized_by or pairs, teams)
    if skewed_keys is None:
        joined = _join_by_season(pairs, teams, columns, num_partitions)
    else:
        non_skewed, skewed = (
            [df.join(skewed_keys, LEAGUE_SEASON, how) for df in (pairs, teams)]
            for how in ("anti", "semi")
        )
        joined = _join_by_season(*non_skewed, columns, num_partitions)
        joined = joined.unionByName(_join_by_team(*skewed, columns))
    return joined.selectExpr(
        *pairs.columns, *(f"{side}_{x}" for side in "ab" for x in columns)
    )


def training_features(
    tourney_games: DataFrame,
    team_features: DataFrame,
    seasons: SeasonSplit = SEASONS,
    fill: bool = True,
    sizes: JoinSizeStats | None = None,
) -> DataFrame:
    """Build one labelled feature row per tournament game, from the first training season on."""
    return with_pair_features(
        _training_pairs(tourney_games, seasons), team_features, fill, sizes
    )


def estimate_training_join_sizes(
    tourney_games: DataFrame, team_features: DataFrame, seasons: SeasonSplit = SEASONS
) -> JoinSizeStats:
    """Compute ``sizes`` to reuse across ``training_features`` calls on the same games and teams."""
    return _measure_seasons(_training_pairs(tourney_games, seasons), team_features)


def scoring_features(pair_list: DataFrame, team_features: DataFrame) -> DataFrame:
    """Build one feature row per well-formed id in a pair list. Unknown teams get zeros."""
    pairs = requested_pairs(pair_list)
    sizes = _measure_seasons(pairs, team_features, paired_only=True)
    seasons = ({"season": season} for season in sizes.paired_seasons)
    season_keys = records_to_dataframe(pairs.sparkSession, seasons, {"season": "INT"})
    return with_pair_features(
        pairs, prefilter_by_keys(team_features, season_keys, ["season"]), sizes=sizes
    )


def input_columns(
    pairs: DataFrame, prefix: str | tuple[str, ...] = INPUT_PREFIXES
) -> list[str]:
    """Return the model input columns of a training or scoring table, in order."""
    return [column for column in pairs.columns if column.startswith(prefix)]


def with_split(matchups: DataFrame, seasons: SeasonSplit = SEASONS) -> DataFrame:
    """Drop rows before the first training season and add each row's split as ``split_name``."""
    split_name = f"""CASE WHEN {seasons.in_training} THEN 'train'
                          WHEN {seasons.in_validation} THEN 'validation'
                          WHEN {seasons.in_holdout} THEN 'holdout'
                          ELSE 'unused' END"""
    return matchups.filter(f"season >= {seasons.first}").select(
        "*", *to_aliased_columns(split_name=split_name)
    )


def _training_pairs(tourney_games: DataFrame, seasons: SeasonSplit) -> DataFrame:
    return canonical_matchups(tourney_games).filter(f"season >= {seasons.first}")


def _measure_seasons(
    pairs: DataFrame, teams: DataFrame, paired_only: bool = False
) -> JoinSizeStats:
    """Count pairs and teams to size their join. ``paired_only`` excludes seasons without pairs."""
    keys = pairs.selectExpr(*LEAGUE_SEASON, "false AS is_team").unionByName(
        teams.selectExpr(*LEAGUE_SEASON, "true AS is_team")
    )
    is_skewed = (
        f"count(*) > {max_task_rows(pairs)} OR count_if(is_team) > {MAX_SEARCHED_TEAMS}"
    )
    sizes = keys.groupBy(*LEAGUE_SEASON).agg(
        *to_aliased_columns(
            row_count="count(*)", crowded=is_skewed, paired="any(NOT is_team)"
        )
    )
    totals = sizes.groupBy("season").agg(
        *to_aliased_columns(
            row_count="sum(row_count)", crowded="any(crowded)", paired="any(paired)"
        )
    )
    season_stats = (totals.filter("paired") if paired_only else totals).collect()
    has_skew = any(row.crowded for row in season_stats)
    return JoinSizeStats(
        tasks=estimate_num_tasks(pairs, sum(row.row_count for row in season_stats)),
        crowded=(
            written(sizes.filter("crowded").select(*LEAGUE_SEASON))
            if has_skew
            else None
        ),
        paired_seasons=[row.season for row in season_stats if row.paired],
    )


def _join_by_season(
    pairs: DataFrame, teams: DataFrame, features: Sequence[str], tasks: int
) -> DataFrame:
    pairs, teams = (df.repartition(tasks, *LEAGUE_SEASON) for df in (pairs, teams))
    for side in "ab":
        keys = {f"own_{key}": key for key in TEAM_SEASON}
        aliases = keys | {f"{side}_{x}": x for x in features}
        lookup = teams.selectExpr(
            *(f"{column} AS {alias}" for alias, column in aliases.items())
        )
        # Use a range predicate: equality would make the team a join key and add a shuffle per side.
        condition = f"""league_id = own_league_id AND season = own_season
                     AND team_{side} >= own_team_id AND team_{side} <= own_team_id"""
        pairs = pairs.join(lookup.hint("merge"), expr(condition), "left").drop(*keys)
    return pairs


def _join_by_team(
    pairs: DataFrame, teams: DataFrame, features: Sequence[str]
) -> DataFrame:
    pairs = spread(pairs)
    for side in "ab":
        renamed = [f"{x} AS {side}_{x}" for x in features]
        lookup = teams.selectExpr(*LEAGUE_SEASON, f"team_id AS team_{side}", *renamed)
        pairs = pairs.join(lookup, [*LEAGUE_SEASON, f"team_{side}"], "left")
    return pairs
