"""Build, write and audit the three feature tables."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

from courtcast.operators import audits
from courtcast.operators.features import (
    JoinSizeStats,
    fill_numeric_nulls,
    scoring_features,
    team_season_features,
    training_features,
    estimate_training_join_sizes,
    zero_non_null_features,
)
from courtcast.seasons import SEASONS, SeasonSplit
from courtcast.session import run_in_parallel
from courtcast.sources.namespace import Namespace
from courtcast.sources.tables import Tables

TEAM_FEATURES = "team_season_features"
TRAINING_FEATURES = "training_features"
SCORING_FEATURES = "scoring_features"
FEATURE_TABLES = (TEAM_FEATURES, TRAINING_FEATURES, SCORING_FEATURES)

# Team features before nulls are filled with zeros, used as input to the audits.
UNFILLED_FEATURES = "unfilled_team_features"


def build_team_features(source: Tables, fill: bool = True) -> DataFrame:
    """Compute ``team_season_features`` from the base tables. The rankings table is optional."""
    return team_season_features(
        source.read("season_games"),
        source.read("box_scores"),
        source.read("tourney_field"),
        source.read("team_rankings") if source.exists("team_rankings") else None,
        fill,
    )


def build_features(
    namespace: Namespace,
    force: bool = False,
    source: Tables | None = None,
    seasons: SeasonSplit = SEASONS,
) -> dict[str, str]:
    """Write the team, training and scoring features; return whether each was built or reused.

    A completed table is reused unless ``force`` is set or its upstream team features were rebuilt.
    Base tables are read from ``source``, which defaults to the namespace. Audits are written to
    ``report_`` tables.
    """
    source = source or namespace

    def write_unfilled_features() -> DataFrame:
        return namespace.store(
            UNFILLED_FEATURES, build_team_features(source, fill=False)
        )

    built = {
        TEAM_FEATURES: namespace.build(
            TEAM_FEATURES, lambda: fill_numeric_nulls(write_unfilled_features()), force
        )
    }
    team_features = namespace.read(TEAM_FEATURES)
    # The training table and its audit share join keys, so compute the size estimates at most once.
    get_join_sizes = cache(
        lambda: estimate_training_join_sizes(
            source.read("tourney_games"), team_features, seasons
        )
    )
    pair_table_builders = {
        TRAINING_FEATURES: lambda: training_features(
            source.read("tourney_games"), team_features, seasons, sizes=get_join_sizes()
        ),
        SCORING_FEATURES: lambda: scoring_features(
            source.read("pair_list"), team_features
        ),
    }
    for name, builder in pair_table_builders.items():
        built[name] = namespace.build(name, builder, force, made_from=TEAM_FEATURES)
    unfilled_exists = namespace.exists(UNFILLED_FEATURES)
    unfilled_features = (
        namespace.read(UNFILLED_FEATURES)
        if unfilled_exists
        else write_unfilled_features()
    )
    _write_audit_reports(namespace, source, seasons, unfilled_features, get_join_sizes)
    return {name: "built" if is_new else "reused" for name, is_new in built.items()}


def _write_audit_reports(
    namespace: Namespace,
    source: Tables,
    seasons: SeasonSplit,
    unfilled_features: DataFrame,
    get_join_sizes: Callable[[], JoinSizeStats],
) -> None:
    """Refresh the audit reports, using the team features from before nulls are zero-filled."""
    training_df = namespace.read(TRAINING_FEATURES)
    game_tables = {
        name: source.read(name) for name in ("season_games", "tourney_games")
    }
    report_builders = {
        "report_game_seasons": lambda: audits.profile_tables(game_tables).drop(
            "null_cells"
        ),
        "report_team_rows": lambda: audits.rows_per_season(unfilled_features),
        "report_team_nulls": lambda: audits.null_audit(unfilled_features),
        "report_training_rows": lambda: audits.rows_per_season(training_df),
        "report_training_inputs": lambda: audits.summarise_features(training_df),
        "report_training_nulls": lambda: audits.null_audit(
            training_features(
                game_tables["tourney_games"],
                zero_non_null_features(unfilled_features),
                seasons,
                fill=False,
                sizes=get_join_sizes(),
            ),
            ["season"],
        ),
    }

    def write_report(name: str) -> None:
        namespace.build(name, report_builders[name], made_from=TRAINING_FEATURES)

    run_in_parallel(namespace.spark, write_report, report_builders)
