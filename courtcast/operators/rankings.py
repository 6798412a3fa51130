"""Aggregations of the rankings published by external ranking systems.

The data can be heavily skewed towards one league or system, so every function uses partial
aggregation before the shuffle and no task collects a team's rows into a list.
"""

from pyspark.sql import DataFrame

from courtcast.functions import to_aliased_columns
from courtcast.operators import LEAGUE_SEASON, TEAM_SEASON

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 500

# HyperLogLog sketches use 2^14 buckets, for a standard error below 1%.
SKETCH_BITS = 14


def ranking_consensus(rankings: DataFrame) -> DataFrame:
    """Compute mean rank, best rank and row count per team and season, over all systems and days."""
    return rankings.groupBy(*TEAM_SEASON).agg(
        *to_aliased_columns(
            avg_rank="avg(ordinal_rank)",
            best_rank="min(ordinal_rank)",
            rank_count="count(*)",
        )
    )


def final_ranks(rankings: DataFrame) -> DataFrame:
    """Return each system's latest non-null rank per team and season, breaking ties by best rank."""
    # Pack day and rank into a BIGINT to allow hash aggregation; max over a struct needs a sort.
    latest = "max(shiftleft(bigint(ranking_day), 32) + (2147483647L - ordinal_rank))"
    return (
        rankings.filter("ordinal_rank IS NOT NULL")
        .groupBy(*TEAM_SEASON, "system_name")
        .agg(
            *to_aliased_columns(
                final_rank=f"int(2147483647L - ({latest} & 4294967295L))"
            )
        )
    )


def final_ranking_consensus(rankings: DataFrame) -> DataFrame:
    """Aggregate only final ranks, so systems that publish more often are not overweighted."""
    return (
        final_ranks(rankings)
        .groupBy(*TEAM_SEASON)
        .agg(
            *to_aliased_columns(
                systems="count(*)",
                avg_rank="avg(final_rank)",
                best_rank="min(final_rank)",
                # The exact median buffers one count per distinct rank, however many systems there are.
                median_rank="median(final_rank)",
            )
        )
    )


def ranking_system_accuracy(rankings: DataFrame, tourney_games: DataFrame) -> DataFrame:
    """Compute how often each system's final ranks predict tournament games. Ties count half."""
    ranks = final_ranks(rankings)
    winners = ranks.withColumnsRenamed({"team_id": "w_team_id", "final_rank": "w_rank"})
    losers = ranks.withColumnsRenamed({"team_id": "l_team_id", "final_rank": "l_rank"})
    results = tourney_games.groupBy(*LEAGUE_SEASON, "w_team_id", "l_team_id").agg(
        *to_aliased_columns(meetings="count(*)")
    )
    results_with_ranks = results.join(winners, [*LEAGUE_SEASON, "w_team_id"]).join(
        losers, [*LEAGUE_SEASON, "l_team_id", "system_name"]
    )
    totals = results_with_ranks.groupBy("system_name").agg(
        *to_aliased_columns(
            games="sum(meetings)",
            correct="sum(if(w_rank < l_rank, meetings, 0))",
            tied="sum(if(w_rank = l_rank, meetings, 0))",
        )
    )
    return totals.selectExpr("*", "(correct + tied / 2) / games AS accuracy")


def rank_quantiles(rankings: DataFrame) -> DataFrame:
    """Approximate the 10th, 50th and 90th percentiles of each team's ranks in a season."""
    quantiles_expr = (
        f"percentile_approx(ordinal_rank, array(0.1, 0.5, 0.9), {QUANTILE_ACCURACY})"
    )
    return (
        rankings.filter("ordinal_rank IS NOT NULL")
        .groupBy(*TEAM_SEASON)
        .agg(*to_aliased_columns(value_count="count(*)", ranks=quantiles_expr))
        .select(
            *TEAM_SEASON,
            "value_count",
            *to_aliased_columns(
                p10_rank="ranks[0]", p50_rank="ranks[1]", p90_rank="ranks[2]"
            ),
        )
    )


def ranking_coverage(rankings: DataFrame) -> DataFrame:
    """Approximate distinct counts of systems, teams and ranking lists per season in one pass."""

    def approx_distinct_expr(columns: str) -> str:
        return (
            f"hll_sketch_estimate(hll_sketch_agg(xxhash64({columns}), {SKETCH_BITS}))"
        )

    return rankings.groupBy("season").agg(
        *to_aliased_columns(
            row_count="count(*)",
            system_count=approx_distinct_expr("system_name"),
            team_count=approx_distinct_expr("team_id"),
            list_count=approx_distinct_expr("league_id, system_name, ranking_day"),
        )
    )
