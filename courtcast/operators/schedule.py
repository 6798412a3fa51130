"""Connected components of a season's schedule: teams linked directly or via common opponents.

Records and ratings are only comparable within a component.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from courtcast.functions import to_aliased_columns
from courtcast.operators import LEAGUE_SEASON
from courtcast.operators.components import connected_components, label_nodes
from courtcast.operators.scans import map_groups
from courtcast.operators.skew import split_hot_keys
from courtcast.session import written

_COMPONENTS_SCHEMA = (
    "league_id BIGINT, season INT, team_id BIGINT, group_id BIGINT, group_size BIGINT"
)


def schedule_groups(games: DataFrame) -> DataFrame:
    """Return each team's component id (the lowest team id) and size, per league and season.

    A normal-sized season's distinct edges are labelled in a single task. Larger seasons use
    join-based graph contraction, which takes a logarithmic number of iterations.
    """
    edges = games.select(
        *LEAGUE_SEASON,
        *to_aliased_columns(
            high="greatest(w_team_id, l_team_id)", low="least(w_team_id, l_team_id)"
        ),
    )
    normal_edges, hot_edges = split_hot_keys(edges, LEAGUE_SEASON)
    components = map_groups(
        normal_edges.distinct(),
        LEAGUE_SEASON,
        [],
        _label_components,
        StructType.fromDDL(_COMPONENTS_SCHEMA),
    )
    return (
        components
        if hot_edges is None
        else components.unionByName(_label_components_by_joins(hot_edges))
    )


def _label_components(links: pa.RecordBatch, season: np.ndarray) -> Iterator[list]:
    edge_idx, team_ids, root_idx = label_nodes(
        season, links["high"].to_numpy(), links["low"].to_numpy()
    )
    key_columns = [links[key].take(edge_idx) for key in LEAGUE_SEASON]
    yield [*key_columns, team_ids, team_ids[root_idx], np.bincount(root_idx)[root_idx]]


def _label_components_by_joins(links: DataFrame) -> DataFrame:
    star_edges = connected_components(links.distinct(), LEAGUE_SEASON)
    members = star_edges.selectExpr(
        *LEAGUE_SEASON, "explode(array(high, low)) AS team_id", "low AS group_id"
    ).distinct()
    group_keys = [*LEAGUE_SEASON, "group_id"]
    return members.join(
        written(
            members.groupBy(*group_keys).agg(*to_aliased_columns(group_size="count(*)"))
        ),
        group_keys,
    )
