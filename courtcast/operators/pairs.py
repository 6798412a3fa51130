"""Parse, generate and validate the list of team pairs that a submission must score."""

from pyspark.sql import DataFrame

from courtcast.functions import double, to_aliased_columns
from courtcast.functions.pair_ids import format_pair_id, is_valid_pair_id, parse_pair_id
from courtcast.functions.probability import NEUTRAL_WIN_PROBABILITY
from courtcast.operators import PAIR, TEAM_SEASON
from courtcast.seasons import CURRENT_STAGE, PAST_STAGE, SEASONS, SeasonSplit

# Approximate block size for the team self-join, which limits the output rows per join key.
TEAMS_PER_BLOCK = 256

_REQUEST_COLUMNS = ["pair_id", "league_id", "stage"]
_COVERAGE_STATUSES = ["malformed", "misordered", "missing", "null_pred", "covered"]


def requested_pairs(pair_list: DataFrame) -> DataFrame:
    """Keep well-formed pair ids and parse them into season and teams, preserving team order."""
    valid_pairs = pair_list.filter(is_valid_pair_id("pair_id"))
    return valid_pairs.select(
        *_REQUEST_COLUMNS, *to_aliased_columns(**parse_pair_id("pair_id"))
    )


def parse_pair_ids(pair_list: DataFrame) -> DataFrame:
    """Parse every pair id into its components, a validation ``status`` and its canonical id."""
    status = """CASE WHEN season IS NULL THEN 'malformed'
                     WHEN team_a = team_b THEN 'same_team'
                     WHEN team_a > team_b THEN 'reversed'
                     ELSE 'ok' END"""
    return (
        pair_list.select(
            *_REQUEST_COLUMNS,
            *to_aliased_columns(id=f"if({is_valid_pair_id('pair_id')}, pair_id, NULL)"),
        )
        .select(*_REQUEST_COLUMNS, *to_aliased_columns(**parse_pair_id("id")))
        .selectExpr(
            *_REQUEST_COLUMNS,
            f"{status} AS status",
            "season",
            "team_a",
            "team_b",
            f"{format_pair_id()} AS canonical_id",
        )
    )


def distinct_teams(pairs: DataFrame) -> DataFrame:
    """Return the distinct teams per league and season, with the number of pairs each appears in."""
    team_id_expr = "explode(array_distinct(array(team_a, team_b))) AS team_id"
    teams = pairs.selectExpr("league_id", "season", team_id_expr)
    return teams.groupBy(*TEAM_SEASON).agg(*to_aliased_columns(pairs="count(*)"))


def blank_submission(
    teams: DataFrame,
    seasons: SeasonSplit = SEASONS,
    teams_per_block: int = TEAMS_PER_BLOCK,
) -> DataFrame:
    """Generate a 0.5 prediction for every pair of teams in a league, for each submission season.

    The output is inherently quadratic in league size. To avoid skew, each league's teams are hashed
    into blocks, and each pair of blocks is a separate join key. Each team pair is generated once
    and only then exploded over the seasons in which both teams are active.
    """
    active_teams = teams.selectExpr(
        "league_id",
        "team_id",
        f"greatest(first_season, {seasons.first_submitted}) AS since",
        f"least(last_season, {seasons.current}) AS until",
    ).filter("since <= until")
    block_counts = active_teams.groupBy("league_id").agg(
        *to_aliased_columns(blocks=f"ceil(count(*) / {teams_per_block})")
    )
    active_teams = active_teams.join(block_counts, "league_id")
    join_keys = ["league_id", "block_a", "block_b"]
    # Set the partition count explicitly: Spark sizes tasks by input, far below this join's output.
    num_partitions = int(teams.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def build_join_side(side: str, other_side: str) -> DataFrame:
        return active_teams.selectExpr(
            "league_id",
            f"pmod(hash(team_id), blocks) AS block_{side}",
            f"explode(sequence(0, blocks - 1)) AS block_{other_side}",
            f"team_id AS team_{side}",
            f"since AS since_{side}",
            f"until AS until_{side}",
        ).repartition(num_partitions, *join_keys)

    first_season = "greatest(since_a, since_b)"
    last_season = "least(until_a, until_b)"
    return (
        build_join_side("a", "b")
        .join(build_join_side("b", "a").hint("merge"), join_keys)
        .filter(f"team_a < team_b AND {first_season} <= {last_season}")
        .selectExpr("*", f"explode(sequence({first_season}, {last_season})) AS season")
        .selectExpr(
            f"{format_pair_id()} AS pair_id",
            "league_id",
            f"if({seasons.in_current}, {CURRENT_STAGE}, {PAST_STAGE}) AS stage",
            "season",
            "team_a",
            "team_b",
            f"{double(NEUTRAL_WIN_PROBABILITY)} AS pred",
        )
    )


def submission_check(pair_list: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Report prediction coverage of requested pairs per league and stage, with gaps by reason."""
    outcome = """CASE WHEN status = 'malformed' THEN 'malformed'
                      WHEN status != 'ok' THEN 'misordered'
                      WHEN found IS NULL THEN 'missing'
                      WHEN pred IS NULL THEN 'null_pred'
                      ELSE 'covered' END"""
    # Salt the null join keys of malformed ids to avoid skew. Their null season never matches.
    requested = parse_pair_ids(pair_list).withColumn(
        "team_a", *to_aliased_columns(team_a="coalesce(team_a, xxhash64(pair_id))")
    )
    counts = {name: f"count_if(outcome = '{name}')" for name in _COVERAGE_STATUSES}
    return (
        requested.join(
            forecasts.selectExpr(*PAIR, "pred", "true AS found"), PAIR, "left"
        )
        .select("league_id", "stage", *to_aliased_columns(outcome=outcome))
        .groupBy("league_id", "stage")
        .agg(*to_aliased_columns(asked="count(*)", **counts))
        .selectExpr("*", "covered = asked AS is_complete")
    )
