"""Schema-valid edge-case rows. All are synthetic, including the malformed feed lines."""

from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from courtcast.sources.schemas import SCHEMAS

MAX_INT = 2**31 - 1
LARGE_TEAM_ID = 999_999_999_999_999_999
EARLY_TIMESTAMP = datetime(2020, 1, 1, 0, 0, 0, 123456, tzinfo=UTC)
LATE_TIMESTAMP = datetime(2026, 3, 30, 23, 59, 59, 999999, tzinfo=UTC)

EDGE_CASE_ROWS = {
    "teams": [
        (-5, 90, 'a "quoted",\r\nname\\', None, None),
        (0, 90, None, 2024, 2023),
        (7, 90, "  東京 🏀 ", None, 2022),
        (8, 90, "", 2026, None),
        (LARGE_TEAM_ID, 90, "#1\rfan", 2022, 2026),
    ],
    "season_games": [
        *[(900_001, 90, 2003, 5, 7, None, 8, 60, "h", 0, EARLY_TIMESTAMP)] * 12,
        (900_002, 90, 2003, 5, 8, 50, 7, 70, " H", None, EARLY_TIMESTAMP),
        (
            900_003,
            90,
            2010,
            -3,
            -5,
            MAX_INT,
            LARGE_TEAM_ID,
            -MAX_INT,
            "A",
            0,
            LATE_TIMESTAMP,
        ),
        (900_004, 90, 2026, 0, 1101, 70, 0, None, None, 0, EARLY_TIMESTAMP),
        (900_005, 91, 2025, 9, 7, 70, 8, 60, "H\n", 0, EARLY_TIMESTAMP),
        (900_006, 1, 2002, 0, 1102, 70, 1101, 60, "H", 0, LATE_TIMESTAMP),
    ],
    "box_scores": [
        (900_001, 90, 2003, 5, 7, 8, *[0] * 26),
        (900_004, 90, 2026, 0, 1101, 0),
        *[(999_999, 92, 2026, 1, 3, 4, *[MAX_INT] * 26)] * 2,
    ],
    "tourney_games": [
        (900_001, 90, 2003, 140, 8, None, 7, None, None, None),
        (900_002, 90, 2003, 140, 7, 1, 8, 0, "N", 0),
        (900_003, 90, 2026, 140, LARGE_TEAM_ID, 1, -5, 0, "N", 0),
        (900_004, 93, 2025, 140, 1, 1, 2, 0, "N", 0),
    ],
    "tourney_field": [
        (90, 2003, "Z02", 7),
        (90, 2003, "W16b", 8),
        (90, 2026, "X16b", -5),
        (90, 2026, "X16", 7),
        (90, 2026, "X16", 8),
        (90, 2026, "X16a", 0),
        (90, 2026, "X01", LARGE_TEAM_ID),
        (90, 2026, "X01", 6),
        (90, 2026, "W01\n", 1101),
        (90, 2026, "W٠١", 1102),
        (90, 2026, "W00", 1103),
        (90, 2026, "", 1104),
        (90, 2026, None, 1105),
        (91, 2026, "Y05", 7),
    ],
    "team_rankings": [
        (90, 2003, 1, "", 7, 2),
        (90, 2003, 1, "", 7, 3),
        (90, 2003, -MAX_INT, "a ", 8, MAX_INT),
        (90, 2003, -1, "", 8, -MAX_INT - 1),
        (90, 2003, MAX_INT, "", 8, None),
        (90, 2026, 3, "A", 0, None),
    ],
    "pair_list": [
        ("2026_007_08", 90, 2, None),
        ("2026_7_8", 90, 2, 0.5),
        ("2026_8_7", 90, 2, 0.5),
        ("2026_7_7", 90, 2, 0.5),
        ("0003_7_8", 90, 1, 0.5),
        ("2003_7_8", 90, 1, 0.5),
        ("2003_07_8", 90, 1, 0.5),
        (f"2026_7_{LARGE_TEAM_ID}", 90, 2, 0.5),
        (f"2026_7_{LARGE_TEAM_ID}9", 90, 2, 0.5),
        ("2026_7_8\n", 90, 2, 0.5),
        ("2026_+7_8", 90, 2, 0.5),
        ("2026_７_8", 90, 3, 0.5),
    ],
    "forecasts": [
        (90, 2003, 7, 8, 0.3),
        (90, 2026, 7, 8, 0.12345),
        (90, 2026, 6, 8, 1.0),
        (90, 2026, 6, LARGE_TEAM_ID, None),
        (90, 2026, -5, LARGE_TEAM_ID, 0.0),
        (90, 2026, 7, LARGE_TEAM_ID, 0.12345),
        (91, 2019, 7, 8, None),
    ],
    "matchup_requests": [
        *[(900_001, EARLY_TIMESTAMP, 90, 8, 7)] * 3,
        (900_002, EARLY_TIMESTAMP, 90, 7, 7),
        (900_003, EARLY_TIMESTAMP, 90, None, 7),
        (900_004, EARLY_TIMESTAMP, 90, 6, 8),
        (900_005, EARLY_TIMESTAMP, 91, 7, 8),
    ],
    "result_feed": [
        (900_001, LATE_TIMESTAMP, "900005,94,2025,9,7,70,8,60,,"),
        (900_002, LATE_TIMESTAMP, "900002,90,2003,5,7,1,8,0, H ,0"),
        (900_003, LATE_TIMESTAMP, '900002,90,2003,5,0000000000000000000007,,9,0,"A,0'),
        (900_004, EARLY_TIMESTAMP, "900002,95,2003,5,8,1,7,0,H,0"),
        (900_005, LATE_TIMESTAMP, "900007,90,2026,1,07,1,7,0,H,0"),
        (900_006, LATE_TIMESTAMP, "900007,90,2026,1,7,1,8,0,H,0\n"),
        (900_007, LATE_TIMESTAMP, "900007,90,2026,1,7,2147483648,8,0,H,0"),
        (900_008, LATE_TIMESTAMP, "9223372036854775807,90,2026,2147483647,7,1,8,0,H,0"),
        (900_009, LATE_TIMESTAMP, ",,,,,,,,,"),
        (900_010, LATE_TIMESTAMP, "\t"),
        (900_011, LATE_TIMESTAMP, "game_id"),
        (900_012, LATE_TIMESTAMP, "900007,90,2026,1,7,1,8,0,H,0,,"),
    ],
    "past_trials": [
        ("b", "odd", None, None, 0.51205),
        ("c", "odd", "RANDOM_FOREST", "{}", 0.51205),
        ("￿", "odd", "random_forest", "{}", 0.60005),
        ("🏀", "odd", "boosted_trees", "{}", 0.60005),
        ("a", "odd", "boosted_trees"),
        ("d", "odd ", "logistic"),
    ],
    "past_evaluations": [
        (900_002, "odd", "old", 2024, date(2025, 1, 1), "accuracy", 0.7, 0.6, 0.5),
        (900_001, "odd", None, None, date(2025, 1, 2), "log_loss", 0.0, 0.6, 0.69),
        (900_001, "odd", "new", 2025, date(2025, 1, 2), "AUC_ROC", 0.9, 0.6, 0.5),
        (900_003, "Odd", "m", 2025, date(2025, 1, 2), "log_loss", 0.5, 0.6, 0.0),
    ],
    "bracket_picks": [
        (-1, 90, 2026, 0, LARGE_TEAM_ID),
        (-1, 90, 2026, 6, 0),
        (-1, 90, 2026, MAX_INT, 8),
        (-1, 90, 2003, 6, 7),
        (-1, 91, 2026, 1, 7),
        (0, 90, 2026),
    ],
}


def write_tables_with_edge_cases(source_dir: Path, target_dir: Path) -> None:
    for name, columns in SCHEMAS.items():
        source_table = pq.read_table(source_dir / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in EDGE_CASE_ROWS[name]],
            source_table.schema,
        )
        pq.write_table(
            pa.concat_tables([source_table, edge_cases]), target_dir / f"{name}.parquet"
        )
