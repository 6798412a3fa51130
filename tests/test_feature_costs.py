"""Check the per-task cost of computing the team features used by every model."""

from courtcast.operators import features, skew
from courtcast.operators.scans import scan_groups
from courtcast.session import written
from tests.brute_force import make_game
from tests.compare import assert_rows
from tests.test_broadcasts import get_broadcast_subplans


def test_team_features_do_not_broadcast_large_tourney_field(
    table, configure, monkeypatch
):
    configure("spark.sql.adaptive.enabled", False)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 1)
    tables = (
        table("season_games", [make_game(1, 1, 2), make_game(2, 2, 1)]),
        table("box_scores", [(1, 1, 2024, 1, 1, 2)]),
        table("tourney_field", [(1, 2024, "W01", 1), (1, 2024, "W16", 2)]),
    )
    features_df = features.team_season_features(*map(written, tables))
    assert "berth" not in get_broadcast_subplans(
        features_df._jdf.queryExecution().executedPlan()
    )
    assert_rows(features_df.select("team_id", "seed_num"), [(1, 1), (2, 16)])


def test_scan_groups_preserves_groups_across_arrow_batches(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    configure("spark.sql.shuffle.partitions", 1)
    df = spark.range(23).selectExpr(
        "id DIV 11 AS high", "int(id % 11 = 0) AS low", "id"
    )

    def concat_ids(group):
        yield (" ".join(str(row_id) for (row_id,) in group),)

    result_df = scan_groups(
        df, ["high", "low"], ["id"], ["id"], concat_ids, {"ids": "STRING"}
    )
    multi_batch_groups = [
        (0, 0, "1 2 3 4 5 6 7 8 9 10"),
        (1, 0, "12 13 14 15 16 17 18 19 20 21"),
    ]
    assert_rows(
        result_df, [*multi_batch_groups, (0, 1, "0"), (1, 1, "11"), (2, 1, "22")]
    )
