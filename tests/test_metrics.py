import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courtcast.operators import audits, metrics, rankings
from courtcast.queries import evaluation, load_reference_sql, teams
from courtcast.sources.tables import records_to_dataframe
from tests.brute_force import area_under_curve
from tests.compare import assert_rows, connect


def make_scored_df(spark, games):
    schema = {"team1_won": "INT", "predicted_prob": "DOUBLE"}
    return records_to_dataframe(
        spark, (dict(zip(schema, game)) for game in games), schema
    )


def assert_is_quantile(estimate, values, quantile):
    values = np.asarray(values, dtype=float)
    assert np.isclose(values, estimate, rtol=0, atol=1e-9).any()
    assert (values < estimate - 1e-9).sum() <= (quantile + 0.01) * len(values) + 1
    assert (values <= estimate + 1e-9).sum() >= (quantile - 0.01) * len(values) - 1


def test_metrics_match_known_values(spark):
    scored_df = make_scored_df(spark, [(1, 0.9), (0, 0.5), (1, 0.5), (0, 0.2)])
    metrics_df = metrics.metrics_with_auc(scored_df).select(
        *metrics.PER_GAME_METRICS, "auc_roc"
    )
    assert_rows(metrics_df, [(0.428700, 0.75, 0.1375, 0.875)], tolerance=1e-6)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 1), st.floats(0.001, 0.999) | st.floats(0.5, 0.50001)),
        min_size=20,
    )
)
def test_roc_auc_matches_pairwise_reference(spark, games):
    games = [(0, 0.5), (1, 0.5), *games]
    labels, probabilities = zip(*games)
    auc = metrics.roc_auc(make_scored_df(spark, games)).first().auc_roc
    assert auc == pytest.approx(area_under_curve(probabilities, labels), abs=1e-12)


@pytest.mark.parametrize(
    ("games", "expected"),
    [
        ([], (0, 0, None)),
        ([(1, 0.4)], (1, 0, None)),
        ([(0, 0.5), (1, 0.5 + 1e-9)], (1, 1, 1.0)),
    ],
    ids=["no games", "one class", "all in one band"],
)
def test_approx_roc_auc_edge_cases(spark, games, expected):
    assert_rows(metrics.estimate_roc_auc(make_scored_df(spark, games)), [expected])


def test_approx_roc_auc_is_within_tolerance(spark, data_dir):
    scored_pdf = connect(data_dir).sql(load_reference_sql("scored_games")).df()
    expected = (
        scored_pdf.y.sum(),
        (1 - scored_pdf.y).sum(),
        area_under_curve(scored_pdf.p, scored_pdf.y),
    )
    assert tuple(evaluation.approx_roc_auc(spark, data_dir).first()) == pytest.approx(
        expected, abs=0.005
    )


def test_feature_summary_handles_empty_input(spark):
    empty_df = spark.range(0).selectExpr("id AS diff_wins")
    assert_rows(
        audits.summarise_features(empty_df), [("diff_wins", 0, None, None, None, None)]
    )
    assert audits.compute_feature_quantiles({"training": empty_df}).isEmpty()


def test_rank_quantiles(spark, data_dir):
    rank_lists = connect(data_dir).sql(
        """SELECT league_id, season, team_id, list(ordinal_rank) FROM team_rankings
           WHERE ordinal_rank IS NOT NULL GROUP BY ALL"""
    )
    ranks_by_team = {row[:3]: row[3] for row in rank_lists.fetchall()}
    rows = teams.approx_rank_quantiles(spark, data_dir).collect()
    assert {row[:3]: row.value_count for row in rows} == {
        k: len(v) for k, v in ranks_by_team.items()
    }
    for row in rows:
        for estimate, quantile in zip(row[4:], (0.1, 0.5, 0.9)):
            assert_is_quantile(estimate, ranks_by_team[row[:3]], quantile)


def test_estimates_are_accurate_for_team_with_many_rankings(spark):
    rankings_df = spark.range(0, 200_000, numPartitions=6).selectExpr(
        "1L AS league_id",
        "2026 AS season",
        "int(id % 2) AS ranking_day",
        "string(id DIV 4) AS system_name",
        "7L AS team_id",
        "int(id * id % 9973) AS ordinal_rank",
    )
    for estimate, quantile in zip(
        rankings.rank_quantiles(rankings_df).first()[4:], (0.1, 0.5, 0.9)
    ):
        assert_is_quantile(estimate, np.arange(200_000) ** 2 % 9973, quantile)
    coverage = rankings.ranking_coverage(rankings_df).first()
    assert coverage[1:] == pytest.approx((200_000, 50_000, 1, 100_000), rel=0.05)


def test_ranking_coverage(spark, data_dir):
    exact_counts = connect(data_dir).sql(
        """SELECT season, count(*), count(DISTINCT system_name), count(DISTINCT team_id),
                  count(DISTINCT (league_id, system_name, ranking_day))
           FROM team_rankings GROUP BY season ORDER BY season"""
    )
    rows = sorted(teams.approx_ranking_coverage(spark, data_dir).collect())
    for row, expected in zip(rows, exact_counts.fetchall(), strict=True):
        assert row[:2] == expected[:2]
        assert row[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)
