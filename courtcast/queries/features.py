"""Queries that build, write and audit the feature tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from courtcast.functions import to_aliased_columns, text
from courtcast.models.signature import Signature, align
from courtcast.operators import TEAM_SEASON, audits, features, games
from courtcast.plans.features import (
    FEATURE_TABLES,
    TEAM_FEATURES,
    TRAINING_FEATURES,
    build_features,
    build_team_features,
)
from courtcast.seasons import CURRENT_STAGE
from courtcast.session import checkpointed
from courtcast.sources.namespace import Namespace
from courtcast.sources.tables import ParquetFolder, read_table, read_tables

# Input schema of a legacy model: different column order and types, plus one unknown column.
OLDER_SIGNATURE = {
    "seed_num": "double",
    "avg_rank": "bigint",
    "wins": "int",
    "coach_years": "int",
    "away_win_pct": "double",
    "rank_count": "double",
}


def team_season_features(
    spark: SparkSession, data_dir: str, fill: bool = True
) -> DataFrame:
    """Build 26 team-season features from records, box scores, ratings, form, seeds and ranks."""
    return build_team_features(ParquetFolder(spark, data_dir), fill)


def canonical_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tournament games as ordered pairs, labelled by whether the lower team ID won."""
    return games.canonical_matchups(read_table(spark, data_dir, "tourney_games"))


def season_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled tournament game to a dataset split."""
    return features.with_split(canonical_matchups(spark, data_dir))


def training_features(
    spark: SparkSession, data_dir: str, fill: bool = True
) -> DataFrame:
    """Build the 78 model features and the label for each tournament game."""
    team_features = checkpointed(team_season_features(spark, data_dir, fill))
    tourney_games = read_table(spark, data_dir, "tourney_games")
    return features.training_features(tourney_games, team_features, fill=fill)


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 78 model features for each valid pair requested for scoring."""
    team_features = checkpointed(team_season_features(spark, data_dir))
    return features.scoring_features(
        read_table(spark, data_dir, "pair_list"), team_features
    )


def align_to_signature(
    spark: SparkSession, data_dir: str, signature: Signature = OLDER_SIGNATURE
) -> DataFrame:
    """Align the team features to a model's input signature."""
    return align(
        team_season_features(spark, data_dir, fill=False), signature, TEAM_SEASON
    )


def feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, write and audit the three feature tables, and return control totals per season."""
    namespace = Namespace.scratch(spark)
    build_features(namespace, source=ParquetFolder(spark, data_dir))

    def compute_control_totals(table_name: str) -> DataFrame:
        df = namespace.read(table_name)
        prefix = "" if "wins" in df.columns else "a_"
        return df.groupBy(
            *to_aliased_columns(table_name=text(table_name)), "season"
        ).agg(
            *to_aliased_columns(
                row_count="count(*)",
                column_count=str(len(df.columns)),
                wins_total=f"sum({prefix}wins)",
                elo_total=f"sum({prefix}elo_rating)",
            )
        )

    return reduce(DataFrame.unionByName, map(compute_control_totals, FEATURE_TABLES))


def rows_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per season in the team feature and training tables."""
    team_seasons = checkpointed(
        team_season_features(spark, data_dir).select(*TEAM_SEASON)
    )
    train_df = features.training_features(
        read_table(spark, data_dir, "tourney_games"), team_seasons
    )
    counts = (
        audits.rows_per_season(df).selectExpr(f"{text(name)} AS table_name", "*")
        for name, df in {
            TEAM_FEATURES: team_seasons,
            TRAINING_FEATURES: train_df,
        }.items()
    )
    return reduce(DataFrame.unionByName, counts).orderBy("table_name", "season")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and class balance of the training, validation and holdout sets."""
    return audits.compute_class_balance(canonical_matchups(spark, data_dir))


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nulls in each team feature before they are filled with zeros."""
    unfilled_df = team_season_features(spark, data_dir, fill=False)
    return audits.null_audit(unfilled_df).drop("columns_with_nulls")


def null_audit_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nulls per training column and season before they are filled with zeros."""
    return audits.null_audit_by_season(training_features(spark, data_dir, fill=False))


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each difference feature in the training table."""
    return audits.summarise_features(training_features(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate difference feature quantiles for the training and current-stage scoring sets."""
    team_features = checkpointed(team_season_features(spark, data_dir))
    tourney_games, pair_list = read_tables(
        spark, data_dir, "tourney_games", "pair_list"
    )
    current_pairs = pair_list.filter(f"stage = {CURRENT_STAGE}")
    return audits.compute_feature_quantiles(
        {
            "training": features.training_features(tourney_games, team_features),
            "scoring": features.scoring_features(current_pairs, team_features),
        }
    )
