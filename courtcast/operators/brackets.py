"""Single-elimination brackets, one per league and season, all simulated in one query plan.

A bracket has 64 slots, each with two *lines* (starting positions) to allow for a play-in game.
Lines 0 and 1 meet in round 0, their winner meets the winner of lines 2 and 3 in round 1, and so on
up to round 6. A team without an opponent gets a bye. Entrants are first limited to these 128 lines
and forecasts to pairs of entrants, so the data aggregated per bracket is bounded regardless of
league size. The rounds then need no further join or shuffle.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from courtcast.functions import double, to_aliased_columns, text
from courtcast.functions.probability import NEUTRAL_WIN_PROBABILITY
from courtcast.functions.seeds import REGIONS, SEEDS_PER_REGION, region_name
from courtcast.operators import LEAGUE_SEASON, TEAM_SEASON
from courtcast.operators.field import parse_seeds
from courtcast.operators.predictions import with_name
from courtcast.operators.skew import (
    prefilter_by_keys,
    prevent_broadcast_if_large,
    spread,
    estimate_num_tasks,
)
from courtcast.session import checkpointed, written

# A region's seeds from the top of the bracket down; adjacent seeds meet in round 1.
SEED_ORDER = (1, 16, 8, 9, 5, 12, 4, 13, 6, 11, 3, 14, 7, 10, 2, 15)

# Names of rounds 0 to 6, regardless of the size of the field.
ROUND_NAMES = (
    "Play-in",
    "Round of 64",
    "Round of 32",
    "Sweet 16",
    "Elite 8",
    "Final Four",
    "Championship",
)

NUM_BRACKET_LINES = 2 ** len(ROUND_NAMES)

# An entrant row with its opponent ids uses about as much memory as this many forecast rows.
ENTRANT_ROW_WEIGHT = 8

# Avoid processing all brackets in a single task, even for small inputs.
MIN_PARTITIONS = 2

# An entry is a user's own copy of a bracket. Each bracket is replicated once per block of entries.
ENTRY_KEYS = ["entry_id", *LEAGUE_SEASON]
ENTRIES_PER_BLOCK = 2_000

_GAME_COLUMNS = [
    "round_no",
    "game_no",
    "team1_id",
    "team2_id",
    "team1_win_prob",
    "winner_id",
]

_BRACKET_KEYS_SQL = ", ".join(LEAGUE_SEASON)
_NEUTRAL_PROBABILITY_SQL = double(NEUTRAL_WIN_PROBABILITY)


def get_entrants(field: DataFrame) -> DataFrame:
    """Assign a ``line`` to each team with a valid seed, keeping the first two teams per slot."""
    slotted_teams = _select_teams_per_slot(parse_seeds(field), per_slot=2)
    return slotted_teams.selectExpr(
        *TEAM_SEASON, "seed", "2 * slot + claim - 1 AS line"
    )


def get_entrants_without_play_ins(field: DataFrame, teams: DataFrame) -> DataFrame:
    """Assign lines like ``get_entrants``, excluding play-in seeds and teams not in ``teams``.

    An opening game that lacks a team is dropped together with the other team. The remaining games
    are renumbered to close the gaps, which changes the matchups in later rounds.
    """
    direct_seeds = (
        parse_seeds(field).filter("play_in IS NULL").join(teams, "team_id", "semi")
    )
    slotted_teams = _select_teams_per_slot(direct_seeds, per_slot=1).repartition(
        *LEAGUE_SEASON
    )
    paired_teams = slotted_teams.selectExpr(
        "*",
        f"count(*) OVER (PARTITION BY {_BRACKET_KEYS_SQL}, slot DIV 2) AS teams_in_game",
    ).filter("teams_in_game = 2")
    line_expr = (
        f"2 * (row_number() OVER (PARTITION BY {_BRACKET_KEYS_SQL} ORDER BY slot) - 1)"
    )
    return paired_teams.selectExpr(*TEAM_SEASON, "seed", f"{line_expr} AS line")


def get_possible_matchups(lines: DataFrame) -> DataFrame:
    """Return all pairs of entrants in each bracket, with ``team_a < team_b``.

    The self-join is bounded because a bracket has at most ``NUM_BRACKET_LINES`` entrants.
    """
    lines = prevent_broadcast_if_large(lines)
    left, right = (
        lines.selectExpr(*LEAGUE_SEASON, f"team_id AS team_{side}") for side in "ab"
    )
    return left.join(right, LEAGUE_SEASON).filter("team_a < team_b")


def materialize_brackets(lines: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Checkpoint the bracket data shared by all simulations, to pass as ``materialized``."""
    return checkpointed(_brackets(lines, forecasts))


def simulate_brackets(
    lines: DataFrame, forecasts: DataFrame, materialized: DataFrame | None = None
) -> DataFrame:
    """Simulate every game of every bracket, always advancing the more likely winner.

    ``lines`` holds the entrants. A matchup without a forecast is treated as even and is won by
    ``team1``, the upper team. Probabilities are rounded for display only after the winner is picked.
    """
    games = _simulate_games(materialized or _brackets(lines, forecasts), _winner_expr)
    seed_columns = to_aliased_columns(team1_seed="team1.seed", team2_seed="team2.seed")
    return games.select(*LEAGUE_SEASON, *_GAME_COLUMNS, *seed_columns)


def simulate_entries(
    lines: DataFrame,
    forecasts: DataFrame,
    picks: DataFrame,
    materialized: DataFrame | None = None,
) -> DataFrame:
    """Simulate each entry's games like ``simulate_brackets``, with picks overriding forecasts.

    A pick selects its ``winner_id`` to win every round through its ``round_no``. If exactly one
    team in a game is picked, it wins; otherwise the forecast decides. ``decided_by`` is ``pick``,
    ``conflict`` or ``forecast``. Picks with a null, an out-of-range round or a team outside the
    bracket are ignored.
    """

    def is_picked_expr(game: str, team: str) -> str:
        return f"coalesce(backed[{game}{team}.team_id] >= {game}round_no, false)"

    def entry_winner_expr(game: str = "") -> str:
        team1_picked = is_picked_expr(game, "team1")
        team2_picked = is_picked_expr(game, "team2")
        return f"if({team1_picked} = {team2_picked}, {_winner_expr(game)}, if({team1_picked}, {game}team1, {game}team2))"

    if materialized is not None:
        # An entry without a bracket has no games.
        picks = prefilter_by_keys(picks, materialized, ["season"])
    lines = written(lines)
    picks_by_entry = (
        picks.filter(f"round_no BETWEEN 0 AND {len(ROUND_NAMES) - 1}")
        .groupBy(*ENTRY_KEYS, *to_aliased_columns(team_id="winner_id"))
        .agg(*to_aliased_columns(round_no="max(round_no)"))
        .join(lines, TEAM_SEASON, "semi")
        .groupBy(*ENTRY_KEYS)
        .agg(
            *to_aliased_columns(
                backed="map_from_entries(collect_list((team_id, round_no)))"
            )
        )
    )
    entries = written(
        picks.select(*ENTRY_KEYS).distinct().join(picks_by_entry, ENTRY_KEYS, "left")
    )
    block_count_columns = to_aliased_columns(
        blocks=f"ceil(count(*) / {ENTRIES_PER_BLOCK})"
    )
    # Keep only the skewed brackets, so the lookup is usually small enough to avoid a shuffle.
    skewed_brackets = written(
        entries.groupBy(*LEAGUE_SEASON).agg(*block_count_columns).filter("blocks > 1")
    )
    replicated_brackets, salted_entries = (
        df.join(skewed_brackets, LEAGUE_SEASON, "left").fillna(1, ["blocks"])
        for df in (materialized or _brackets(lines, forecasts), spread(entries))
    )
    replicated_brackets = replicated_brackets.selectExpr(
        "*", "explode(sequence(0, blocks - 1)) AS block"
    )
    salted_entries = salted_entries.selectExpr(
        *entries.columns, "pmod(xxhash64(entry_id), blocks) AS block"
    )
    num_picked_expr = (
        f"int({is_picked_expr('', 'team1')}) + int({is_picked_expr('', 'team2')})"
    )
    return _simulate_games(
        salted_entries.join(replicated_brackets, [*LEAGUE_SEASON, "block"]),
        entry_winner_expr,
    ).selectExpr(
        *ENTRY_KEYS,
        *_GAME_COLUMNS,
        f"array('forecast', 'pick', 'conflict')[{num_picked_expr}] AS decided_by",
    )


def advance_odds(
    lines: DataFrame, forecasts: DataFrame, materialized: DataFrame | None = None
) -> DataFrame:
    """Compute each entrant's exact probability of advancing past each round.

    Games are assumed to be independent. A team's probability of losing in a round is the sum, over
    the possible opponents in the adjacent group of lines, of the probability that the opponent
    reaches that round times the probability that it beats the team.
    """
    first_opponent_line_expr = "shiftleft(shiftright(line, round_no) ^ 1, round_no)"
    opponents_expr = f"array_compact(slice(teams, {first_opponent_line_expr} + 1, shiftleft(1, round_no)))"
    loss_prob_expr = f"""aggregate({opponents_expr}, 0D, (risk, rival) ->
        risk + rounds[round_no][rival.line] * {_win_probability_expr("rival", "teams[line]")})"""
    advance_probs_expr = f"""transform(rounds[round_no], (reached, line) ->
        if(reached = 0, 0D, reached * greatest(1 - {loss_prob_expr}, 0D)))"""
    probs_by_round_expr = _accumulate_rounds_expr(
        "transform(teams, team -> if(team IS NULL, 0D, 1D))", advance_probs_expr
    )
    return (
        (materialized or _brackets(lines, forecasts))
        .selectExpr(
            *LEAGUE_SEASON,
            "teams",
            f"posexplode({probs_by_round_expr}) AS (round_no, odds)",
        )
        .selectExpr("*", "inline(array_compact(teams))")
        .selectExpr(*TEAM_SEASON, "round_no", "odds[line] AS advance_prob")
    )


def build_nested_brackets(
    games: DataFrame, teams: DataFrame, regions: Mapping[str, str] = REGIONS
) -> DataFrame:
    """Nest ``simulate_brackets`` output into one record per bracket with its champion and rounds."""
    teams = prevent_broadcast_if_large(teams)
    for team in ("team1", "team2"):
        games = with_name(games, teams, f"{team}_id", f"{team}_name").selectExpr(
            "*",
            f"struct({team}_id AS team_id, {team}_name AS team_name, {team}_seed AS seed,"
            f" int(substr({team}_seed, 2, 2)) AS seed_num) AS {team}",
        )
    region_expr = region_name("substr(team1_seed, 1, 1)", regions)
    game_expr = (
        f"struct(game_no, {region_expr} AS region, team1, team2, team1_win_prob,"
        " if(winner_id = team1_id, team1, team2) AS winner)"
    )
    round_name_expr = (
        f"array({', '.join(map(text, ROUND_NAMES))})[round_no] AS round_name"
    )
    return (
        games.repartition(*LEAGUE_SEASON)
        .groupBy(*LEAGUE_SEASON, "round_no")
        .agg(*to_aliased_columns(games=f"sort_array(collect_list({game_expr}))"))
        .groupBy(*LEAGUE_SEASON)
        .agg(
            *to_aliased_columns(
                rounds=f"sort_array(collect_list(struct(round_no, {round_name_expr}, games)))"
            )
        )
        .selectExpr(
            *LEAGUE_SEASON,
            "element_at(rounds, -1).games[0].winner AS champion",
            "rounds",
        )
    )


def bracket_summary(nested_brackets: DataFrame) -> DataFrame:
    """Count games per round and region in ``build_nested_brackets`` output, adding the champion."""
    return (
        nested_brackets.selectExpr(*LEAGUE_SEASON, "champion", "inline(rounds)")
        .selectExpr("*", "explode(array_distinct(games.region)) AS region")
        .selectExpr(
            *LEAGUE_SEASON,
            "round_no",
            "region",
            "round_name",
            "bigint(size(filter(games.region, other -> other = region))) AS games",
            "champion.team_id AS champion_id",
            "champion.team_name AS champion_name",
        )
    )


def bracket_backtest(predicted: DataFrame, tourney_games: DataFrame) -> DataFrame:
    """Score the games from ``simulate_brackets`` against actual tournament results.

    Each team contributes the smaller of its predicted and actual win counts as correct picks.
    """
    wins = predicted.selectExpr(
        *LEAGUE_SEASON,
        "winner_id AS team_id",
        "struct(round_no, winner_id AS team_id) AS pick",
    ).unionByName(
        tourney_games.selectExpr(
            *LEAGUE_SEASON,
            "w_team_id AS team_id",
            "struct(day_num, game_id, w_team_id AS team_id) AS result",
        ),
        allowMissingColumns=True,
    )
    wins_by_team = wins.groupBy(*TEAM_SEASON).agg(
        *to_aliased_columns(
            picks="count(pick)",
            results="count(result)",
            pick="max(pick)",
            result="max(result)",
        )
    )
    totals = wins_by_team.groupBy(*LEAGUE_SEASON).agg(
        *to_aliased_columns(
            predicted_games="sum(picks)",
            actual_games="sum(results)",
            correct_picks="sum(least(picks, results))",
            predicted_champion="max(pick).team_id",
            actual_champion="max(result).team_id",
        )
    )
    return totals.filter("predicted_games > 0 AND actual_games > 0").selectExpr(
        "*", "predicted_champion = actual_champion AS champion_correct"
    )


def compute_entry_standings(
    entry_games: DataFrame, predicted: DataFrame, tourney_games: DataFrame
) -> DataFrame:
    """Score and rank the entries from ``simulate_entries`` using ``bracket_backtest`` scoring.

    ``gain`` is an entry's score minus that of the forecast-only baseline, ``predicted``. Ties share
    a ``place``, which is derived from the entry count per score to avoid sorting all the entries of
    a skewed bracket.
    """
    actual_wins = tourney_games.groupBy(
        *LEAGUE_SEASON, *to_aliased_columns(winner_id="w_team_id")
    ).count()
    entry_scores = (
        entry_games.groupBy(*ENTRY_KEYS, "winner_id")
        .agg(*to_aliased_columns(picks="count(*)", round_no="max(round_no)"))
        .join(written(actual_wins), [*LEAGUE_SEASON, "winner_id"], "left")
        .groupBy(*ENTRY_KEYS)
        .agg(
            *to_aliased_columns(
                correct_picks="sum(least(picks, coalesce(count, 0)))",
                champion_id="max_by(winner_id, round_no)",
            )
        )
    )
    entry_scores = written(entry_scores)
    score_keys = [*LEAGUE_SEASON, "correct_picks"]
    baseline_scores = bracket_backtest(predicted, tourney_games).selectExpr(
        *LEAGUE_SEASON, "correct_picks AS unaided", "actual_champion"
    )
    partition_clause = f"PARTITION BY {_BRACKET_KEYS_SQL}"
    score_ranks = (
        entry_scores.groupBy(*score_keys)
        .count()
        .join(baseline_scores, LEAGUE_SEASON)
        .selectExpr(
            "*",
            f"sum(count) OVER ({partition_clause}) AS entries",
            f"1 + sum(count) OVER ({partition_clause} ORDER BY correct_picks DESC) - count AS place",
        )
    )
    return entry_scores.join(written(score_ranks), score_keys).selectExpr(
        *ENTRY_KEYS,
        "correct_picks",
        "correct_picks - unaided AS gain",
        "champion_id",
        "champion_id = actual_champion AS champion_correct",
        "entries",
        "place",
    )


def _simulate_games(
    brackets: DataFrame, build_winner_expr: Callable[..., str]
) -> DataFrame:
    """Expand ``_brackets`` rows into one row per game, advancing ``build_winner_expr(game)``."""
    # Initialize each line as a game without an opponent, so all rounds use the same logic.
    initial_games_expr = f"""transform(teams, (team, line) -> struct(
        -1 AS round_no, line AS game_no, team AS team1, if(false, team, NULL) AS team2,
        {_NEUTRAL_PROBABILITY_SQL} AS chance))"""
    matchups_expr = f"""transform(sequence(1, shiftright({NUM_BRACKET_LINES}, round_no + 1)), game_no -> struct(
        game_no AS game_no,
        {build_winner_expr("rounds[round_no][2 * game_no - 2].")} AS team1,
        {build_winner_expr("rounds[round_no][2 * game_no - 1].")} AS team2))"""
    games_expr = f"""transform({matchups_expr}, pair -> struct(
        round_no AS round_no, pair.game_no AS game_no, pair.team1 AS team1, pair.team2 AS team2,
        {_win_probability_expr("pair.team1", "pair.team2")} AS chance))"""
    return (
        brackets.selectExpr(
            "*",
            f"inline(flatten({_accumulate_rounds_expr(initial_games_expr, games_expr)}))",
        )
        .filter("team1 IS NOT NULL AND team2 IS NOT NULL")
        .selectExpr(
            "*",
            "team1.team_id AS team1_id",
            "team2.team_id AS team2_id",
            # Round twice: floating-point error in 1 - pred could misround an exact halfway value.
            "round(round(chance, 12), 4) AS team1_win_prob",
            f"{build_winner_expr()}.team_id AS winner_id",
        )
    )


def _select_teams_per_slot(seeds: DataFrame, per_slot: int) -> DataFrame:
    """Keep the first ``per_slot`` teams in each ``slot`` (0 to 63), ordered by seed and team id."""
    region_index_expr = f"instr({text(''.join(REGIONS))}, seed_region) - 1"
    seed_index_expr = f"int(array_position(array{SEED_ORDER}, seed_num)) - 1"
    slot_rank_expr = f"row_number() OVER (PARTITION BY {_BRACKET_KEYS_SQL}, slot ORDER BY seed, team_id)"
    return (
        # Keys are never null, but an explicit filter lets all joins on entrants reuse one shuffle.
        seeds.filter(
            " AND ".join(
                f"{column} IS NOT NULL" for column in [*TEAM_SEASON, "seed_num"]
            )
        )
        .selectExpr(
            *TEAM_SEASON,
            "seed",
            f"{SEEDS_PER_REGION} * ({region_index_expr}) + {seed_index_expr} AS slot",
        )
        .selectExpr("*", f"{slot_rank_expr} AS claim")
        .filter(f"claim <= {per_slot}")
    )


def _brackets(lines: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Build one row per bracket: ``teams`` indexed by line, ``preds`` by line and higher team id.

    Each entrant row includes its opponent ids, so the forecasts are shuffled only once, by team.
    Partitions are sized by row count because the rows compress too well for byte size to be useful.
    """
    weighted_row_count = forecasts.count() + ENTRANT_ROW_WEIGHT * lines.count()
    num_partitions = max(
        MIN_PARTITIONS, estimate_num_tasks(forecasts, weighted_row_count)
    )
    entrants = lines.selectExpr(
        "*", f"collect_list(team_id) OVER (PARTITION BY {_BRACKET_KEYS_SQL}) AS rivals"
    )
    non_null_forecasts = (
        forecasts.filter("pred IS NOT NULL")
        .repartition(num_partitions, *LEAGUE_SEASON, "team_a")
        .selectExpr(
            *(f"{key} AS own_{key}" for key in LEAGUE_SEASON),
            "team_a",
            "team_b",
            "pred",
        )
    )
    join_condition = """league_id = own_league_id AND season = own_season AND team_id = team_a
                AND array_contains(rivals, team_b)"""
    entrants = entrants.repartition(num_partitions, *TEAM_SEASON)
    entrant_forecasts = entrants.join(
        non_null_forecasts.hint("merge"), expr(join_condition), "left"
    )
    forecasts_by_team = entrant_forecasts.groupBy(*TEAM_SEASON, "line", "seed").agg(
        *to_aliased_columns(
            preds="map_from_entries(collect_list(if(pred IS NULL, NULL, (team_b, pred))))"
        )
    )
    # A map referenced directly inside the lambda would be inlined and rebuilt for every line.
    line_array_exprs = {
        column: f"transform(array_repeat({column}, {NUM_BRACKET_LINES}), (entrants, line) -> entrants[line])"
        for column in ("preds", "teams")
    }
    return (
        forecasts_by_team.repartition(num_partitions, *LEAGUE_SEASON)
        .groupBy(*LEAGUE_SEASON)
        .agg(
            *to_aliased_columns(
                teams="map_from_entries(collect_list((line, struct(line, team_id, seed))))",
                preds="map_from_entries(collect_list((line, preds)))",
            )
        )
        .select(*LEAGUE_SEASON, *to_aliased_columns(**line_array_exprs))
    )


def _win_probability_expr(team: str, opponent: str) -> str:
    """Build SQL for the probability that ``team`` beats ``opponent``, both elements of ``teams``."""
    forecast_expr = f"""if({team}.team_id < {opponent}.team_id,
        preds[{team}.line][{opponent}.team_id], 1 - preds[{opponent}.line][{team}.team_id])"""
    return f"coalesce({forecast_expr}, {_NEUTRAL_PROBABILITY_SQL})"


def _accumulate_rounds_expr(start: str, step: str) -> str:
    """Build SQL for an array holding the result of ``step`` for each ``round_no``.

    ``step`` can read the previous round's result (``start`` in round 0) as ``rounds[round_no]``.
    """
    return f"""aggregate(
        sequence(0, {len(ROUND_NAMES) - 1}), array({start}),
        (rounds, round_no) -> concat(rounds, array({step})),
        rounds -> slice(rounds, 2, {len(ROUND_NAMES)}))"""


def _winner_expr(game: str = "") -> str:
    """Build SQL for the team that advances.

    A team with a bye has a neutral win probability and advances as either ``team1`` or ``team2``.
    """
    return f"if({game}chance >= {_NEUTRAL_PROBABILITY_SQL}, coalesce({game}team1, {game}team2), {game}team2)"
