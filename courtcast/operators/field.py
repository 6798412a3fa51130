"""The tournament field: qualifying teams with their seeds and regions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from courtcast.functions import to_aliased_columns
from courtcast.functions.seeds import (
    REGIONS,
    play_in_letter,
    region_name,
    seed_number,
    seed_region,
)
from courtcast.operators import LEAGUE_SEASON, TEAM_SEASON
from courtcast.operators.skew import with_row_numbers, prevent_broadcast_if_large

_REGION_KEYS = ["league_id", "region"]


def parse_seeds(seeds: DataFrame, regions: Mapping[str, str] = REGIONS) -> DataFrame:
    """Parse ``berth`` into its seed components. Malformed values yield nulls and never raise."""
    return seeds.select(
        *TEAM_SEASON,
        *to_aliased_columns(
            seed="berth",
            seed_region=seed_region("berth"),
            seed_num=seed_number("berth"),
            play_in=play_in_letter("berth"),
            region=region_name(seed_region("berth"), regions),
        ),
    )


def with_team_seeds(pairs: DataFrame, seeds: DataFrame) -> DataFrame:
    """Add the raw ``berth`` values as ``team_a_seed`` and ``team_b_seed``, null if unseeded."""
    seeds = prevent_broadcast_if_large(seeds)
    for team in ("team_a", "team_b"):
        lookup = seeds.selectExpr(
            *LEAGUE_SEASON, f"team_id AS {team}", f"berth AS {team}_seed"
        )
        pairs = pairs.join(lookup, [*LEAGUE_SEASON, team], "left")
    return pairs


def seeded_teams(seeds: DataFrame, teams: DataFrame) -> DataFrame:
    """Return the seeded teams found in ``teams``, with names and parsed seeds, in seed order."""
    return _join_team_names(seeds, teams).orderBy(
        "league_id", asc_nulls_last("seed"), "team_id"
    )


def teams_by_region(
    seeds: DataFrame, teams: DataFrame, regions: Mapping[str, str] = REGIONS
) -> DataFrame:
    """Rank the teams found in ``teams`` by seed within each region. ``seeds`` covers one season."""
    region_teams = _join_team_names(seeds, teams).select(
        "*", *to_aliased_columns(region=region_name("region_code", regions))
    )
    return with_row_numbers(region_teams, _REGION_KEYS, ["seed", "team_id"]).selectExpr(
        *_REGION_KEYS,
        "int(position) AS list_position",
        "group_size AS region_size",
        "team_id",
        "team_name",
        "seed",
        "seed_num",
    )


def region_lists(ranked_teams: DataFrame) -> DataFrame:
    """Nest ``teams_by_region`` into one record per league and region with its ordered ``teams``."""
    team = "struct(list_position, team_id, team_name, seed, seed_num)"
    return ranked_teams.groupBy(*_REGION_KEYS).agg(
        *to_aliased_columns(teams=f"sort_array(collect_list({team}))")
    )


def _join_team_names(seeds: DataFrame, teams: DataFrame) -> DataFrame:
    joined = parse_seeds(seeds).join(teams.select("team_id", "team_name"), "team_id")
    return joined.selectExpr(
        *TEAM_SEASON, "team_name", "seed", "seed_region AS region_code", "seed_num"
    )
