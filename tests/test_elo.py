import numpy as np
import pytest

from courtcast.operators import elo_slices
from courtcast.operators.elo import elo_game_odds, elo_ratings
from courtcast.operators.elo_tuning import compare_elo_settings
from courtcast.operators.ladder import EloSettings
from courtcast.operators.scans import SCANNED_ROW_WEIGHT
from courtcast.plans.ratings import RATED_GAMES, SEASON_RATINGS, rate_new_games
from tests.brute_force import make_game, simulate_elo, random_games
from tests.compare import assert_rows
from tests.stops import fail_before_commit

SMALL_LEAGUE = random_games(30, teams=5, seasons=[2019, 2024], league=2)
GAMES = random_games(300, teams=40, seasons=[2020, 2024]) + SMALL_LEAGUE


def test_ratings_match_known_values(table):
    games = [
        make_game(1, 1, 2, day=1, venue="H"),
        make_game(2, 3, 1, day=2, venue="A"),
        make_game(3, 1, 2, day=3),
        make_game(4, 4, 1, season=2025),
    ]
    expected = {
        2024: [1506.456408, 1472.577389, 1520.966203],
        2025: [1488.619324, 1479.433042, 1515.724652, 1516.222982],
    }
    rows = [
        (1, season, team_id, rating)
        for season in expected
        for team_id, rating in enumerate(expected[season], start=1)
    ]
    assert_rows(elo_ratings(table("season_games", games)), rows, tolerance=1e-6)


def test_results_are_independent_of_partitioning_and_batch_size(table, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    games_df = table("season_games", GAMES).repartition(5)
    settings = EloSettings(k_factor=20, home_bonus=60, carry=0.9)
    expected_ratings, expected_odds = simulate_elo(GAMES, 20, 60, 0.9)
    assert_rows(elo_ratings(games_df, settings), expected_ratings)
    assert_rows(elo_game_odds(games_df, settings), expected_odds)


@pytest.fixture
def passes(monkeypatch):
    """Record the number of settings evaluated in each pass over the slices of skewed leagues."""
    settings_counts = []
    original_play_slices = elo_slices.play_slices
    monkeypatch.setattr(
        elo_slices,
        "play_slices",
        lambda *args: settings_counts.append(len(args[1]))
        or original_play_slices(*args),
    )
    return settings_counts


def test_skewed_league_is_rated_in_slices(table, hot_above, passes):
    hot_above(150, SCANNED_ROW_WEIGHT)
    games = GAMES + [make_game(1, 0, 1, season=2020, day=6)] * 90
    assert_rows(elo_game_odds(table("season_games", games)), simulate_elo(games)[1])
    assert passes


def test_skewed_league_resumes_from_initial_ratings(spark, table, hot_above):
    expected_ratings, _ = simulate_elo(GAMES)
    initial_ratings_df = spark.createDataFrame(
        [row for row in expected_ratings if row[1] < 2024],
        "league_id BIGINT, season INT, team_id BIGINT, elo_rating DOUBLE",
    )
    hot_above(120, SCANNED_ROW_WEIGHT)
    ratings_df = elo_ratings(
        table("season_games", GAMES).filter("season = 2024"), opening=initial_ratings_df
    )
    assert_rows(ratings_df, [row for row in expected_ratings if row[1] == 2024])


@pytest.mark.parametrize("task_rows", [10**9, 300], ids=["plain", "hot"])
def test_tuning_metrics_match_independent_runs(table, hot_above, passes, task_rows):
    hot_above(task_rows, SCANNED_ROW_WEIGHT)
    rows = compare_elo_settings(table("season_games", GAMES)).collect()
    assert len({row[:3] for row in rows}) == len(rows) == 18
    assert passes == [18] * len(passes) and (task_rows == 300) <= len(passes) <= 6
    for row in rows:
        _, odds = simulate_elo(GAMES, row.k_factor, row.home_bonus, row.carry_pct / 100)
        winner_probs = np.array([game[-2] for game in odds])
        assert row.games == len(GAMES)
        assert row.log_loss == pytest.approx(-np.log(winner_probs).mean(), abs=1e-10)
        assert row.brier_score == pytest.approx(
            np.square(1 - winner_probs).mean(), abs=1e-10
        )


def test_late_arriving_games_recompute_only_their_own_and_later_seasons(
    spark, table, namespace
):
    late_games = [
        make_game(1, 3, 77, season=2024, day=0),
        make_game(2, 1, 2, season=2021, league=2),
    ]
    rate_new_games(namespace, table("season_games", GAMES), batch_id=1)
    initial_files = set(namespace.read(SEASON_RATINGS).inputFiles())
    rate_new_games(namespace, table("season_games", late_games), batch_id=2)
    assert_rows(namespace.read(SEASON_RATINGS), simulate_elo(GAMES + late_games)[0])
    rewritten_df = spark.read.parquet(
        *set(namespace.read(SEASON_RATINGS).inputFiles()) - initial_files
    )
    assert_rows(
        rewritten_df.select("league_id", "season").distinct(),
        [(1, 2024), (2, 2021), (2, 2024)],
    )


def test_failed_batch_must_be_retried_and_retry_is_idempotent(table, namespace):
    games_df = table("season_games", SMALL_LEAGUE)
    with fail_before_commit(SEASON_RATINGS):
        rate_new_games(namespace, games_df, batch_id=1)
    with pytest.raises(RuntimeError, match="run it again"):
        rate_new_games(namespace, games_df, batch_id=2)
    for batch_id, batch_df in [(1, games_df), (1, games_df), (2, games_df.limit(0))]:
        rate_new_games(namespace, batch_df, batch_id)
    assert namespace.read(RATED_GAMES).count() == len(SMALL_LEAGUE)
    assert_rows(namespace.read(SEASON_RATINGS), simulate_elo(SMALL_LEAGUE)[0])
