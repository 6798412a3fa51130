"""Check the shuffles and per-task data volume of bracket queries."""

import math
import re
from itertools import combinations
from unittest.mock import Mock

import pytest

from courtcast.models.logistic import LogisticModel
from courtcast.models.registry import ModelRegistry
from courtcast.operators import brackets, skew
from courtcast.plans import prediction
from courtcast.plans.features import TEAM_FEATURES
from courtcast.queries.brackets import entry_standings
from courtcast.session import written
from tests.brute_force import make_game
from tests.compare import assert_rows

FIELD = [
    (1, 2026, "W01", 2),
    (1, 2026, "W16", 1),
    (1, 2026, "W08", 3),
    (1, 2026, "bad", 4),
]


def test_forecasts_are_shuffled_once_into_bounded_partitions(
    table, configure, monkeypatch
):
    configure("spark.sql.adaptive.enabled", False)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 1)
    monkeypatch.setattr(skew, "MAX_DEALT_ROWS", 20)
    forecasts = [
        (1, 2026, a, b, None if a == 2 else 0.75)
        for a, b in combinations(range(1, 21), 2)
    ]
    entrants_df = brackets.get_entrants(table("tourney_field", FIELD))
    odds_df = brackets.advance_odds(entrants_df, written(table("forecasts", forecasts)))
    plan = odds_df._jdf.queryExecution().executedPlan().toString()
    (num_partitions,) = re.findall(
        r"Exchange hashpartitioning\([^)]*team_[ab]#\w+, (\d+)\)", plan
    )
    assert int(num_partitions) >= len(forecasts) / 20
    final_round_df = odds_df.filter("round_no = 6").select("team_id", "advance_prob")
    assert_rows(final_round_df, [(1, 0.5625), (2, 0.125), (3, 0.3125)])


def test_publish_brackets_aggregates_forecasts_once(
    spark, namespace, table, monkeypatch
):
    namespace.replace("tourney_field", table("tourney_field", FIELD))
    namespace.replace("teams", table("teams", [(1, 1, "One"), (2, 1, "Two")]))
    columns = ["1L AS league_id", "2026 AS season", "id AS team_id", "id AS wins"]
    namespace.replace(
        TEAM_FEATURES, spark.range(9).filter("id != 3").selectExpr(*columns)
    )
    model = LogisticModel({"diff_wins": "bigint"}, [0.0], [1.0], [math.log(3)], 0.0, 2)
    monkeypatch.setattr(ModelRegistry, "load", lambda *_: model)
    calls, original_brackets = [], brackets._brackets
    monkeypatch.setattr(
        brackets, "_brackets", lambda *args: calls.append(1) or original_brackets(*args)
    )
    summary_df = prediction.publish_brackets(namespace)
    assert len(calls) == 1
    assert_rows(
        summary_df.select("round_no", "champion_name"), [(1, "Two"), (2, "Two")]
    )
    final_round_df = namespace.read(prediction.ADVANCE_ODDS).filter("round_no = 6")
    assert_rows(
        final_round_df.select("team_id", "advance_prob"),
        [(1, 0.1875), (2, 0.675), (3, 0.1375)],
    )


@pytest.fixture
def standings(spark, table, tmp_path):
    """Return a function that ranks 2024 and 2026 entries by game results. Invalid rows are synthetic."""
    keys = [(1, 2024), (1, 2026), (2, 2024), (None, 2024), (1, None)]
    seeds = list(enumerate(["W01", "W16", "W08", "W09", None], 1))
    picks = [
        (10,),
        (11, 6, 4),
        (11, 6, 4),
        (12, 1, 2),
        (12, 7, 4),
        (12, 1, 99),
        (None, 6, 4),
    ]

    def rank_entries(games):
        tables = {
            "tourney_field": [
                (*key, seed, team_id) for key in keys for team_id, seed in seeds
            ],
            "forecasts": [
                (*key, 1, *rest) for key in keys for rest in [(2, 0.75), (3, None)]
            ],
            "bracket_picks": [
                (entry_id, *key, *pick) for key in keys for entry_id, *pick in picks
            ],
            "tourney_games": games,
        }
        for name, rows in tables.items():
            table(name, rows).write.parquet(str(tmp_path / f"{name}.parquet"))
        return entry_standings(spark, str(tmp_path))

    return rank_entries


@pytest.mark.parametrize("entries_per_block", [3, 4])
def test_standings_aggregate_forecasts_once(standings, monkeypatch, entries_per_block):
    monkeypatch.setattr(brackets, "ENTRIES_PER_BLOCK", entries_per_block)
    brackets_spy = Mock(wraps=brackets._brackets)
    monkeypatch.setattr(brackets, "_brackets", brackets_spy)
    assert_rows(
        standings(
            [
                make_game(1, 1, 2, day=1),
                make_game(2, 4, 3, day=1),
                make_game(3, 4, 1, day=2),
                (4, 1),
            ]
        ),
        [
            (11, 1, 2024, 3, 2, 4, True, 4, 1),
            (10, 1, 2024, 1, 0, 1, False, 4, 2),
            (None, 1, 2024, 1, 0, 1, False, 4, 2),
            (12, 1, 2024, 0, -1, 2, False, 4, 4),
        ],
    )
    assert brackets_spy.call_count == 1


@pytest.mark.parametrize(
    ("played", "seasons"), [([make_game(1, 1, 2), (2, 1)], [(2024,)]), ([], [])]
)
def test_standings_filter_out_unplayed_seasons_early(
    standings, monkeypatch, played, seasons
):
    brackets_spy = Mock(wraps=brackets._brackets)
    spread_spy = Mock(wraps=brackets.spread)
    monkeypatch.setattr(brackets, "_brackets", brackets_spy)
    monkeypatch.setattr(brackets, "spread", spread_spy)
    standings_df = standings(played)
    for df in (standings_df, *brackets_spy.call_args.args, *spread_spy.call_args.args):
        assert_rows(df.select("season").distinct(), seasons)
