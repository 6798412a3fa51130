"""Parse and format submission ids such as ``2026_1101_1102`` (a season and two team ids)."""

from courtcast.functions import text

# Team ids are limited to 18 digits so that they always fit in a BIGINT.
PAIR_ID_PATTERN = r"\A[0-9]{4}_[0-9]{1,18}_[0-9]{1,18}\z"


def is_valid_pair_id(pair_id: str) -> str:
    """Check that the entire string is a pair id. Signs and whitespace are invalid."""
    return f"coalesce({pair_id} RLIKE {text(PAIR_ID_PATTERN)}, false)"


def parse_pair_id(pair_id: str) -> dict[str, str]:
    """Extract ``season``, ``team_a`` and ``team_b`` from a valid id, preserving team order."""
    return {
        "season": f"try_cast(substr({pair_id}, 1, 4) AS INT)",
        "team_a": f"try_cast(substring_index(substr({pair_id}, 6), '_', 1) AS BIGINT)",
        "team_b": f"try_cast(substring_index({pair_id}, '_', -1) AS BIGINT)",
    }


def format_pair_id(
    season: str = "season", team: str = "team_a", opponent: str = "team_b"
) -> str:
    """Build a pair id with the lower team id first."""
    return f"concat({season}, '_', least({team}, {opponent}), '_', greatest({team}, {opponent}))"
