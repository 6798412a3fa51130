"""Check that tables over the row limit are not broadcast, regardless of file size."""

from pkgutil import resolve_name

import pytest

from courtcast.operators import skew
from tests.brute_force import make_game

CASES = [
    ("evaluation.log_loss_improvement", "tourney_field"),
    ("evaluation.baseline_comparison", "tourney_field"),
    ("evaluation.baseline_comparison", "tourney_games"),
    ("predictions.enrich_predictions", "tourney_field"),
    ("brackets.bracket_backtest", "tourney_field"),
    ("brackets.bracket_summary", "tourney_field"),
    ("brackets.bracket_summary", "teams"),
    ("brackets.round_advance_odds", "tourney_field"),
    ("brackets.knockout_bracket", "tourney_field"),
    ("intake.source_checks", "tourney_field"),
    ("intake.source_checks", "teams"),
    ("ratings.elo_backtest", "tourney_field"),
    ("evaluation.seed_baseline", "tourney_field"),
    ("evaluation.seed_matchup_history", "tourney_field"),
]


@pytest.fixture(scope="module")
def folder(table, tmp_path_factory):
    tables = {
        "teams": [(1, 1, "One"), (2, 1, "Two")],
        "season_games": [make_game(1, 1, 2), make_game(2, 2, 1)],
        "box_scores": [(1, 1, 2024, 1, 1, 2)],
        "tourney_games": [make_game(3, 1, 2), make_game(4, 2, 1)],
        "tourney_field": [(1, 2024, "W01", 1), (1, 2024, "W16", 2)],
        "forecasts": [
            (1, 2024, 1, team_id, 1 / team_id) for team_id in range(2, 5_000)
        ],
    }
    tables_dir = tmp_path_factory.mktemp("small_files")
    for name, rows in tables.items():
        table(name, rows).write.parquet(str(tables_dir / f"{name}.parquet"))
    return str(tables_dir)


def get_broadcast_subplans(plan) -> str:
    """Return the concatenated text of the BroadcastExchange subtrees in a physical plan."""
    if plan.nodeName() == "BroadcastExchange":
        return plan.toString()
    children = plan.children()
    return "".join(
        get_broadcast_subplans(children.apply(i)) for i in range(children.size())
    )


@pytest.mark.parametrize(("query", "name"), CASES)
def test_table_over_row_limit_is_not_broadcast(
    spark, folder, configure, monkeypatch, query, name
):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.exchange.reuse", False)
    configure("spark.sql.maxMetadataStringLength", 2000)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 1)
    monkeypatch.setattr("courtcast.queries.brackets.checkpointed", lambda df: df)
    monkeypatch.setattr(
        "courtcast.sources.namespace.Namespace.store", lambda _, __, df: df
    )
    result_df = resolve_name(f"courtcast.queries.{query}")(spark, folder)
    plan = result_df._jdf.queryExecution().executedPlan()
    assert f"{name}.parquet" in plan.toString()
    assert f"{name}.parquet" not in get_broadcast_subplans(plan)
