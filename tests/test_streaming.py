"""Tests that each streaming job matches its batch query despite out-of-order rows and failures."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from courtcast.operators.metrics import forecast_metrics, scored_games
from courtcast.plans.ratings import CURRENT_RATINGS
from courtcast.queries import load_reference_sql
from courtcast.sources.tables import read_table, read_tables
from courtcast.streaming import forecasts, teams
from courtcast.streaming.runtime import run_available_now, file_stream
from tests.compare import assert_same_frame, assert_same_table, connect
from tests.stops import fail_after_commit, fail_before_commit


@pytest.fixture
def run_stream(spark, data_dir, namespace, tmp_path, configure):
    """Return a function that streams a table through a job in three random micro-batches.

    The random split spreads duplicate rows across batches. The job fails once before committing
    the first batch and once after committing the second, so Spark replays both.
    """
    configure("spark.sql.shuffle.partitions", 2)

    def run(source_table, job, output_table):
        source_data = pq.read_table(f"{data_dir}/{source_table}.parquet")
        batch_indices = np.array_split(
            np.random.default_rng(5).permutation(source_data.num_rows), 3
        )
        landing_dir = tmp_path / "landing"
        landing_dir.mkdir()

        def write_batch(batch_id):
            pq.write_table(
                source_data.take(batch_indices[batch_id]),
                landing_dir / f"{batch_id}.parquet",
            )

        def run_job():
            run_available_now(
                job(
                    file_stream(
                        spark, str(landing_dir), source_table, files_per_batch=1
                    ),
                    namespace,
                )
            )

        write_batch(0)
        with fail_before_commit(output_table):
            run_job()
        run_job()
        write_batch(1)
        with fail_after_commit(output_table):
            run_job()
        write_batch(2)
        run_job()
        return namespace.read(output_table)

    return run


@pytest.fixture
def assert_matches(data_dir):
    def assert_matches_sql(df, sql):
        assert_same_table(df.toArrow(), connect(data_dir).sql(sql).to_arrow_table())

    return assert_matches_sql


def test_season_records(run_stream, assert_matches):
    records_df = run_stream(
        "season_games", teams.maintain_season_records, teams.RECORDS
    )
    assert_matches(records_df, load_reference_sql("season_records"))


def test_ranking_consensus(run_stream, assert_matches):
    consensus_df = run_stream(
        "team_rankings", teams.maintain_ranking_consensus, teams.CONSENSUS
    )
    assert_matches(consensus_df, load_reference_sql("ranking_consensus"))


def test_form(run_stream, assert_matches):
    assert_matches(
        run_stream("season_games", teams.maintain_form, teams.FORM).drop("recent"),
        f"""SELECT league_id, season, team_id, max(recent_games) AS recent_games,
                   arg_max(recent_form, game_no) AS last10_win_pct, max(day_num) AS last_day
            FROM ({load_reference_sql("rolling_form")}) GROUP BY ALL""",
    )


def test_elo_ratings(run_stream, assert_matches):
    assert_matches(
        run_stream("season_games", teams.maintain_elo_ratings, CURRENT_RATINGS),
        f"""SELECT league_id, team_id, season, elo_rating, games_rated
            FROM ({load_reference_sql("elo_ratings")})
            JOIN (SELECT league_id, team_id, count(*) AS games_rated
                  FROM ({load_reference_sql("team_game_log")}) GROUP BY ALL) USING (league_id, team_id)
            QUALIFY season = max(season) OVER (PARTITION BY league_id)""",
    )


def test_matchup_lookup(spark, data_dir, run_stream, assert_matches):
    static_dfs = read_tables(spark, data_dir, "forecasts", "teams")
    responses_df = run_stream(
        "matchup_requests",
        lambda requests_df, namespace: forecasts.maintain_answers(
            requests_df, *static_dfs, namespace
        ),
        forecasts.ANSWERS,
    )
    assert_matches(responses_df, load_reference_sql("matchup_lookup"))


def test_forecast_metrics(spark, data_dir, run_stream):
    games_df, forecasts_df = read_tables(spark, data_dir, "tourney_games", "forecasts")
    metrics_df = run_stream(
        "tourney_games",
        lambda stream_df, namespace: forecasts.maintain_forecast_metrics(
            stream_df, forecasts_df, namespace
        ),
        forecasts.RUNNING_METRICS,
    )
    scored_df = scored_games(games_df, forecasts_df, keep_unscored=True)
    assert_same_frame(metrics_df, forecast_metrics(scored_df, ["season"]))
    assert (
        metrics_df.selectExpr("sum(games + unscored_games)").first()[0]
        == games_df.count()
    )
