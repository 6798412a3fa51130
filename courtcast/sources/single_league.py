"""Adapter from the common single-league schema, which has no league or game IDs, to base tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from courtcast.seasons import CURRENT_STAGE, PAST_STAGE, SEASONS, SeasonSplit
from courtcast.sources.schemas import SCHEMAS
from courtcast.sources.tables import Tables

# Most source columns match our names without underscores (e.g. WTeamID). These are the exceptions.
SOURCE_COLUMNS = {
    "berth": "Seed",
    "first_season": "FirstD1Season",
    "last_season": "LastD1Season",
    "pair_id": "ID",
    "ranking_day": "RankingDayNum",
}

# Encodes season, day, winner and loser as decimal digits, so same-day games sort by team ID.
GAME_ID = "((Season * 1000L + DayNum) * 100000 + WTeamID) * 100000 + LTeamID"


@dataclass(frozen=True)
class SingleLeagueTables:
    """Casts ``loaded`` tables from inferred types to the base schemas. Missing columns are null."""

    loaded: Tables
    seasons: SeasonSplit = SEASONS
    league_id: int = 1

    def exists(self, name: str) -> bool:
        return self.loaded.exists(name)

    def read(self, name: str) -> DataFrame:
        source_df = self.loaded.read(name)
        available_columns = {column.lower() for column in source_df.columns}
        is_current = f"startswith(ID, '{self.seasons.current}_')"
        derived_exprs = {
            "league_id": str(self.league_id),
            "game_id": GAME_ID,
            "stage": f"if({is_current}, {CURRENT_STAGE}, {PAST_STAGE})",
        }

        def resolve_expr(column: str) -> str:
            source_name = SOURCE_COLUMNS.get(column, column.replace("_", ""))
            return (
                f"`{source_name}`"
                if source_name.lower() in available_columns
                else derived_exprs.get(column, "NULL")
            )

        return source_df.selectExpr(
            *(
                f"CAST({resolve_expr(column)} AS {sql_type}) AS {column}"
                for column, sql_type in SCHEMAS[name].items()
            )
        )
