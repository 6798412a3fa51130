import json
import math
import random
from collections import Counter
from itertools import combinations, product

import pytest

from courtcast.operators import brackets, field
from courtcast.queries.brackets import (
    bracket_summary,
    knockout_bracket,
    teams_by_region,
)
from tests.compare import assert_rows, assert_same_frame

STANDARD_SEEDS = [f"{region}{seed:02d}" for region in "WXYZ" for seed in range(1, 17)]
SEEDS_WITH_PLAY_INS = [
    seed + suffix
    for seed in STANDARD_SEEDS
    for suffix in (("a", "b") if seed.endswith("16") else ("",))
]


@pytest.fixture
def drawn(table):
    return lambda seeds: table(
        "tourney_field",
        [(1, 2026, seed, team_id) for team_id, seed in enumerate(seeds)],
    )


@pytest.fixture
def teams(table):
    return table("teams", [(team_id, 1, f"Team {team_id}") for team_id in range(68)])


def random_probabilities(team_count):
    rng = random.Random(3)
    pairs = combinations(range(team_count), 2)
    return {
        pair: rng.choice([rng.random(), rng.random(), 0.5, 1.0, None]) for pair in pairs
    }


def make_forecasts_df(table, probabilities):
    return table(
        "forecasts", [(1, 2026, *pair, pred) for pair, pred in probabilities.items()]
    )


def read_json_records(directory):
    lines = (
        line
        for part_file in directory.glob("*.json")
        for line in part_file.read_text().split("\n")
    )
    return [json.loads(line) for line in lines if line]


def test_upper_slot_wins_without_forecasts(table, drawn):
    games_df = brackets.simulate_brackets(
        brackets.get_entrants(drawn(SEEDS_WITH_PLAY_INS)), table("forecasts", [])
    )
    rows = games_df.orderBy("round_no").collect()
    assert list(Counter(row.round_no for row in rows).values()) == [
        4,
        32,
        16,
        8,
        4,
        2,
        1,
    ]
    assert rows[-1].winner_id == SEEDS_WITH_PLAY_INS.index("W01")


def test_dropping_play_ins_drops_opponents_and_compacts_bracket(table, drawn, teams):
    entrants_df = brackets.get_entrants_without_play_ins(
        drawn(SEEDS_WITH_PLAY_INS), teams
    )
    rows = (
        brackets.simulate_brackets(entrants_df, table("forecasts", []))
        .orderBy("round_no")
        .collect()
    )
    assert list(Counter(row.round_no for row in rows).values()) == [28, 14, 7, 3, 2, 1]
    assert not any(row.team1_seed.endswith("01") for row in rows)


def test_entrant_modes_match_on_standard_64_team_field(table, drawn, teams):
    forecasts_df = make_forecasts_df(table, random_probabilities(64))
    assert_same_frame(
        brackets.simulate_brackets(
            brackets.get_entrants(drawn(STANDARD_SEEDS)), forecasts_df
        ),
        brackets.simulate_brackets(
            brackets.get_entrants_without_play_ins(drawn(STANDARD_SEEDS), teams),
            forecasts_df,
        ),
    )


def test_title_odds_equal_the_sum_over_all_outcomes(table, drawn):
    seeds = ["W08", "W16b", "Z02", "W01", "W16a", "W09", "X03"]
    tree = ((((3, (4, 1)), (0, 5)), 6), 2)
    probabilities = random_probabilities(len(seeds))

    def get_win_probability(team, opponent):
        pred = probabilities[min(team, opponent), max(team, opponent)]
        return 0.5 if pred is None else pred if team < opponent else 1 - pred

    def enumerate_outcomes(node):
        if isinstance(node, int):
            return [(node, 1.0)]
        return [
            (winner, p * q * get_win_probability(winner, loser))
            for (upper, p), (lower, q) in product(*map(enumerate_outcomes, node))
            for winner, loser in ((upper, lower), (lower, upper))
        ]

    expected = [
        (
            team_id,
            math.fsum(p for winner, p in enumerate_outcomes(tree) if winner == team_id),
        )
        for team_id in range(7)
    ]
    odds_df = brackets.advance_odds(
        brackets.get_entrants(drawn(seeds)), make_forecasts_df(table, probabilities)
    )
    assert_rows(
        odds_df.filter("round_no = 6").select("team_id", "advance_prob"),
        expected,
        1e-12,
    )


def test_bracket_export_contains_all_games_in_order(spark, data_dir, tmp_path):
    bracket_summary(spark, data_dir, str(tmp_path / "export"))
    records = sorted(
        read_json_records(tmp_path / "export"),
        key=lambda r: (r["league_id"], r["season"]),
    )
    exported = [
        (
            r["league_id"],
            r["season"],
            bracket_round["round_no"],
            game["game_no"],
            game["team1"]["team_id"],
        )
        + (game["team2"]["team_id"], game["team1_win_prob"], game["winner"]["team_id"])
        for r in records
        for bracket_round in r["rounds"]
        for game in bracket_round["games"]
    ]
    assert exported == sorted(map(tuple, knockout_bracket(spark, data_dir).collect()))
    assert all(r["champion"] == r["rounds"][-1]["games"][0]["winner"] for r in records)


def test_region_export_preserves_teams_and_order(spark, data_dir, tmp_path):
    region_teams_df = teams_by_region(spark, data_dir, str(tmp_path / "export"))
    exported = [
        (
            record["league_id"],
            record["region"],
            position,
            team["team_id"],
            team["team_name"],
        )
        for record in read_json_records(tmp_path / "export")
        for position, team in enumerate(record["teams"], start=1)
    ]
    assert_rows(region_teams_df.drop("region_size", "seed", "seed_num"), exported)


def test_large_region_aggregates_to_single_record(spark):
    teams_df = spark.range(120_000).selectExpr(
        "1L AS league_id",
        "2026 AS season",
        "'TBD' AS berth",
        "id AS team_id",
        "'' AS team_name",
    )
    regions_df = field.region_lists(field.teams_by_region(teams_df, teams_df))
    assert regions_df.select("teams.team_id").collect() == [(list(range(120_000)),)]
