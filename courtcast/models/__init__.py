"""Training, comparison, persistence and scoring of models for ``team_a``'s win probability."""

import math

LABEL = "team1_won"
RANDOM_SEED = 42

# Every task sends a histogram for every node of every tree, regardless of its row count. This
# overhead dominates in small partitions, so extra cores are better spent on more trials.
MIN_GAMES_PER_PARTITION = 4_000
MAX_GAMES_PER_PARTITION = 50_000
MIN_PARTITIONS = 2


class SingleClassLabelsError(ValueError):
    """Raised when the training data does not contain both a win and a loss."""

    def __init__(self, message: str = "training rows must hold both labels"):
        super().__init__(message)


def get_training_partition_count(num_games: int) -> int:
    """Return the partition count for ``num_games`` training rows, independent of cluster size."""
    return max(
        math.ceil(num_games / MAX_GAMES_PER_PARTITION),
        min(MIN_PARTITIONS, num_games // MIN_GAMES_PER_PARTITION),
    )
