"""Parse berth codes such as ``W01`` or ``Z16b``: region, seed and optional play-in letter."""

from collections.abc import Mapping

from courtcast.functions import text

# Region letters in bracket order, with their display names.
REGIONS = {"W": "West", "X": "East", "Y": "South", "Z": "Midwest"}
UNKNOWN_REGION = "Unknown"
SEEDS_PER_REGION = 16

BERTH_PATTERN = r"\A[WXYZ](0[1-9]|1[0-6])[ab]?\z"


def is_valid_berth(berth: str) -> str:
    """Check that the entire string is a berth code. Case and whitespace matter; null is invalid."""
    return f"coalesce({berth} RLIKE {text(BERTH_PATTERN)}, false)"


def seed_region(berth: str) -> str:
    """Extract the region letter, or null if the berth is invalid."""
    return f"if({is_valid_berth(berth)}, substr({berth}, 1, 1), NULL)"


def seed_number(berth: str) -> str:
    """Extract the seed within the region (1 is the top seed), or null if the berth is invalid."""
    return f"if({is_valid_berth(berth)}, try_cast(substr({berth}, 2, 2) AS INT), NULL)"


def play_in_letter(berth: str) -> str:
    """Extract the ``a`` or ``b`` suffix of a play-in berth, or null for any other value."""
    return (
        f"if({is_valid_berth(berth)} AND length({berth}) = 4, substr({berth}, 4), NULL)"
    )


def region_name(letter: str, regions: Mapping[str, str] = REGIONS) -> str:
    """Map a region letter to its display name. Null and unrecognized values map to ``Unknown``."""
    cases = " ".join(
        f"WHEN {text(code)} THEN {text(name)}" for code, name in regions.items()
    )
    return f"CASE {letter} {cases} ELSE {text(UNKNOWN_REGION)} END"
