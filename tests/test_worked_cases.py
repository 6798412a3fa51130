"""Small test cases with hand-calculated expected results. The invalid rows are synthetic."""

import math

from courtcast.operators import brackets
from courtcast.operators.audits import source_checks
from courtcast.operators.pairs import submission_check
from courtcast.operators.rankings import ranking_system_accuracy
from tests.brute_force import make_game
from tests.compare import assert_rows

FIELD = [
    (1, 2024, berth, team) for team, berth in enumerate(["W01", "W16", "W08", "W09"], 1)
]
PLAYED_GAMES = [
    make_game(1, 1, 2, day=1),
    make_game(2, 4, 3, day=1),
    make_game(3, 4, 1, day=2),
]


def test_source_checks(namespace, table):
    tables = {
        "teams": [(1, 1), (2, 1)],
        "season_games": [
            *[make_game(1, 1, 2)] * 2,
            make_game(2, 1, 9, venue="h", scores=(50, 50)),
            make_game(3, 2, 1, scores=(None, 4)),
        ],
        "box_scores": [(1, 1, 2024, 1, 1, 2, 10, 20, 0, 0, 0), (8, 1, 2024, 1, 1, 2)],
        "tourney_field": [(1, 2024, "W01", 1), (1, 2024, "TBD", 2)],
        "tourney_games": PLAYED_GAMES,
        "team_rankings": [(1, 2024, 1, "A", 1, 1), (1, 2024, 1, "A", 7, 2)],
    }
    for name, rows in tables.items():
        namespace.replace(name, table(name, rows))
    game_checks = [
        "repeated_game",
        "missing_score",
        "winner_not_ahead",
        "bad_venue",
        "unknown_team",
    ]
    two_row_checks = [
        "box_without_game",
        "box_score_mismatch",
        "invalid_berth",
        "unknown_ranked_team",
    ]
    expected = [(name, 4, 1) for name in game_checks] + [
        (name, 2, 1) for name in two_row_checks
    ]
    assert_rows(source_checks(namespace), [*expected, ("team_not_drawn", 3, 2)])


def test_submission_check(table):
    pair_ids = [
        "2026_1_2",
        "2026_1_3",
        "2026_1_4",
        "2026_1_5",
        "2026_2_1",
        "2026_2_2",
        "2026-1-2",
    ]
    pairs_df = table(
        "pair_list", [(pair_id, 1, 2) for pair_id in pair_ids] + [("2025_1_2", 1, 1)]
    )
    forecasts_df = table(
        "forecasts", [(1, 2026, 1, 2, 0.6), (1, 2026, 1, 3), (1, 2025, 1, 2, 0.0)]
    )
    expected = [(1, 2, 7, 1, 2, 2, 1, 1, False), (1, 1, 1, 0, 0, 0, 0, 1, True)]
    assert_rows(submission_check(pairs_df, forecasts_df), expected)


def test_ranking_system_accuracy(table):
    snapshots = [(9, "A", [1, 4, 2, 2]), (1, "A", [4, 1, 3, 2]), (1, "B", [2, 1, None])]
    ranking_rows = [
        (1, 2024, day, system, *team_rank)
        for day, system, ranks in snapshots
        for team_rank in enumerate(ranks, 1)
    ]
    accuracy_df = ranking_system_accuracy(
        table("team_rankings", ranking_rows), table("tourney_games", PLAYED_GAMES)
    )
    assert_rows(accuracy_df, [("A", 3, 1, 1, 0.5), ("B", 1, 0, 0, 0.0)])


def test_brackets_and_entries_are_scored_and_ranked(table, monkeypatch):
    monkeypatch.setattr(brackets, "ENTRIES_PER_BLOCK", 2)
    entrants_df = brackets.get_entrants(table("tourney_field", FIELD))
    forecasts_df = table("forecasts", [])
    predicted_df = brackets.simulate_brackets(entrants_df, forecasts_df)
    played_df = table("tourney_games", PLAYED_GAMES)
    assert_rows(
        brackets.bracket_backtest(predicted_df, played_df),
        [(1, 2024, 3, 3, 1, 1, 4, False)],
    )

    picks = [
        (10,),
        (11, 6, 4),
        (11, 1, 4),
        (12, 1, 3),
        (12, 1, 4),
        (12, 7, 2),
        (13, 1, 2),
    ]
    picks = table(
        "bracket_picks", [(entry_id, 1, 2024, *pick) for entry_id, *pick in picks]
    )
    entry_brackets_df = brackets.simulate_entries(entrants_df, forecasts_df, picks)
    assert_rows(
        entry_brackets_df.filter("round_no = 1 AND game_no = 2").select(
            "entry_id", "winner_id", "decided_by"
        ),
        [
            (10, 3, "forecast"),
            (11, 4, "pick"),
            (12, 3, "conflict"),
            (13, 3, "forecast"),
        ],
    )
    assert_rows(
        brackets.compute_entry_standings(
            entry_brackets_df, predicted_df, played_df
        ).drop("league_id", "season"),
        [
            (11, 3, 2, 4, True, 4, 1),
            (10, 1, 0, 1, False, 4, 2),
            (12, 1, 0, 1, False, 4, 2),
            (13, 0, -1, 2, False, 4, 4),
        ],
    )
