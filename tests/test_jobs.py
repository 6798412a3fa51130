"""Integration tests for the five pipeline stages, from CSV files to a submission."""

import json

import numpy as np
import pytest
from courtcast.models.logistic import fit_logistic
from courtcast.models.newton import LogisticSettings
from courtcast.models.scoring import score
from courtcast.models.trees import BoostingSettings, ForestSettings
from courtcast.operators.features import with_pair_features
from courtcast.plans.features import (
    FEATURE_TABLES,
    TEAM_FEATURES,
    TRAINING_FEATURES,
    build_features,
)
from courtcast.plans.serving import serve
from courtcast.sources.namespace import Namespace
from courtcast.sources.tables import read_table
from tests.brute_force import make_game, log_loss
from tests.compare import assert_same_frame, connect
from tests.stops import fail_before_commit

GRID = [BoostingSettings(3, 2), ForestSettings(5, 3), LogisticSettings(0.001)]


def test_feature_build_reuses_committed_tables_unless_forced(namespace, table):
    source_rows = {
        "season_games": [make_game(1, 1, 2)],
        "tourney_games": [make_game(1, 2, 1)],
    }
    for name in (
        "season_games",
        "box_scores",
        "tourney_field",
        "tourney_games",
        "pair_list",
    ):
        namespace.replace(name, table(name, source_rows.get(name, [])))

    def get_column_counts():
        return [len(namespace.read(name).columns) for name in FEATURE_TABLES]

    baseline_namespace = Namespace.scratch(namespace.spark)
    build_features(baseline_namespace, source=namespace)
    with fail_before_commit(TRAINING_FEATURES):
        build_features(namespace)
    namespace.replace(
        "team_rankings", table("team_rankings", [(1, 2024, 1, "A", 1, 5)])
    )
    assert list(build_features(namespace).values()) == ["reused", "built", "built"]
    assert (
        get_column_counts() == [28, 75, 75]
        and namespace.last_commit(TEAM_FEATURES).version == 1
    )
    report_tables = [
        name for name in baseline_namespace.tables() if name.startswith("report_")
    ]
    assert len(report_tables) == 6
    for name in report_tables:
        assert_same_frame(namespace.read(name), baseline_namespace.read(name))
    assert list(build_features(namespace, force=True).values()) == ["built"] * 3
    assert get_column_counts() == [31, 84, 84]
    null_counts = dict(
        namespace.read("report_team_nulls")
        .select("column_name", "null_count")
        .collect()
    )
    assert (null_counts["avg_rank"], null_counts["fg_pct"]) == (1, 2)
