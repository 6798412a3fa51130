"""Data quality checks on the base tables, and ingestion of new and corrected results."""

from pyspark.sql import DataFrame, SparkSession

from courtcast.operators import audits
from courtcast.plans import results, write_tables_in_parallel
from courtcast.plans.features import TEAM_FEATURES
from courtcast.session import checkpointed, run_in_parallel
from courtcast.sources.feed import bad_lines, good_lines, parse_feed
from courtcast.sources.manifest import BASE_TABLES
from courtcast.sources.namespace import Namespace
from courtcast.sources.schemas import GAME_SCHEMA
from courtcast.sources.tables import ParquetFolder, read_table

KEY_TABLES = [*BASE_TABLES, "forecasts"]
FEED_GAMES = "feed_games"


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each key table's raw files: row count, column count and season range."""
    paths = map(ParquetFolder(spark, data_dir).path, KEY_TABLES)
    tables = run_in_parallel(spark, lambda path: spark.read.parquet(path), paths)
    return audits.profile_tables(dict(zip(KEY_TABLES, tables))).drop("null_cells")


def season_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the seasons, games, leagues and teams in the regular-season and tournament logs."""
    logs = {
        name: read_table(spark, data_dir, name)
        for name in ("season_games", "tourney_games")
    }
    return audits.season_coverage(logs)


def source_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, inconsistent and unmatched rows in the base tables."""
    return audits.source_checks(ParquetFolder(spark, data_dir))


def feed_parse(
    spark: SparkSession, data_dir: str, into: Namespace | None = None
) -> DataFrame:
    """Write valid feed lines as typed game records, quarantine the rest, and return all lines."""
    parsed = checkpointed(parse_feed(read_table(spark, data_dir, "result_feed")))
    write_tables_in_parallel(
        into or Namespace.scratch(spark),
        {
            FEED_GAMES: lambda: good_lines(parsed),
            results.QUARANTINE: lambda: bad_lines(parsed),
        },
    )
    return parsed.select("line_id", "status", *GAME_SCHEMA)


def results_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's new and corrected results and return the updated game table."""
    namespace = Namespace.scratch(spark)
    results.store_games(namespace, read_table(spark, data_dir, "season_games"))
    results.merge_feed(namespace, read_table(spark, data_dir, "result_feed"))
    return results.current_games(namespace)


def feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed and return the refreshed team features, flagging recomputed leagues."""
    namespace = Namespace.scratch(spark)
    source = ParquetFolder(spark, data_dir)
    results.store_games(namespace, source.read("season_games"))
    results.refresh_team_features(namespace, source)
    results.merge_feed(namespace, source.read("result_feed"))
    refreshed_leagues = results.refresh_team_features(namespace, source).selectExpr(
        "*", "true AS refreshed"
    )
    team_features = namespace.read(TEAM_FEATURES)
    return team_features.join(refreshed_leagues, "league_id", "left").fillna(
        {"refreshed": False}
    )
