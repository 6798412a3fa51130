"""Example-based tests for season records, recent form and the feature tables."""

from courtcast.operators import features, form, records
from tests.brute_force import make_game, random_games
from tests.compare import assert_rows, assert_same_frame


def test_missing_scores_are_imputed_with_mean_for_same_outcome(table):
    games_df = table(
        "season_games",
        [
            make_game(1, 1, 2, scores=(80, 60)),
            make_game(2, 1, 2, scores=(None, 70)),
            make_game(3, 2, 1, scores=(90, None)),
        ],
    )
    team_record_df = records.season_records(games_df).filter("team_id = 1")
    assert_rows(
        team_record_df, [(1, 2024, 1, 2, 1, 3, 2 / 3, 160 / 3, 220 / 3, 40 / 3)]
    )


def test_away_record_requires_exact_venue_codes(table):
    games = [
        make_game(1, 1, 2, venue="H"),
        make_game(2, 3, 1, venue="A"),
        make_game(3, 1, 2, venue="a"),
    ]
    away_records_df = records.away_record(table("season_games", games))
    assert_rows(away_records_df, [(1, 2024, 2, 0, 1, 0.0), (1, 2024, 3, 1, 1, 1.0)])


def test_efficiency_ratios_handle_zero_attempts_and_turnovers(table):
    averages_df = records.box_score_averages(
        table("box_scores", [(1, 1, 2024, 1, 1, 2, *[0] * 26)])
    )
    ratios_df = records.with_efficiency_ratios(averages_df).select(
        "fg_pct", "ft_pct", "ast_to_ratio"
    )
    assert_rows(ratios_df, [(0.0, 0.0, 1.0)] * 2)


def test_final_form_uses_chronological_order(table):
    losing_streak = [
        make_game(20 - day, *((1, 2) if day < 2 else (2, 1)), day=day)
        for day in range(12)
    ]
    short_season = [make_game(31, 3, 4), make_game(32, 4, 3), make_game(33, 3, 4)]
    win_pct_df = form.final_form(
        table("season_games", losing_streak + short_season)
    ).drop("league_id", "season")
    assert_rows(win_pct_df, [(1, 0.0), (2, 1.0), (3, 2 / 3), (4, 1 / 3)])


def test_rolling_form_is_unchanged_by_hot_key_splitting(table, hot_above):
    skewed_games = (
        random_games(150, teams=3, seasons=[2024]) + [make_game(7, 0, 1, day=5)] * 90
    )
    games_df = table(
        "season_games",
        skewed_games + random_games(40, teams=9, seasons=[2024], league=2),
    )
    unsplit_df = form.rolling_form(games_df)
    hot_above(50)
    split_df = form.rolling_form(games_df)
    assert "block" in split_df._jdf.queryExecution().toString()
    assert_same_frame(split_df, unsplit_df)


def test_features_handle_missing_rankings_and_unknown_teams(table):
    team_features_df = features.team_season_features(
        table("season_games", [make_game(1, 1, 2)]),
        table("box_scores", []),
        table("tourney_field", []),
    )
    training_df = features.training_features(
        table("tourney_games", [make_game(1, 9, 1)]), team_features_df
    )
    scoring_df = features.scoring_features(
        table("pair_list", [("2024_9_1", 1, 1)]), team_features_df
    )
    assert (
        len(team_features_df.columns),
        len(training_df.columns),
        len(scoring_df.columns),
    ) == (28, 75, 75)
    assert features.input_columns(training_df) == features.input_columns(scoring_df)
    checked_columns = ["a_elo_rating", "b_elo_rating", "diff_wins", "a_ast_to_ratio"]
    assert_rows(
        training_df.select("team1_won", *checked_columns), [(0, 1516.0, 0.0, 1, 0.0)]
    )
    assert_rows(scoring_df.select(*checked_columns), [(0.0, 1516.0, -1, 0.0)])
