"""Season ranges for training, validation, holdout and submission."""

from dataclasses import dataclass

PAST_STAGE = 1
CURRENT_STAGE = 2


@dataclass(frozen=True)
class SeasonSplit:
    """A time-based split, so models are never evaluated on games older than their training data.

    Training covers ``first`` through ``last_training``, and validation covers the seasons between
    ``last_training`` and ``holdout``. ``current`` is the season whose tournament has not been
    played yet. A past-stage submission covers ``first_submitted`` through ``current - 1``.
    """

    first: int = 2003
    last_training: int = 2022
    holdout: int = 2025
    current: int = 2026
    first_submitted: int = 2022

    def __post_init__(self) -> None:
        if not self.first <= self.last_training < self.holdout:
            raise ValueError(
                f"training seasons must come before the holdout season: {self}"
            )

    @property
    def in_training(self) -> str:
        return f"season BETWEEN {self.first} AND {self.last_training}"

    @property
    def in_validation(self) -> str:
        return f"season BETWEEN {self.last_training + 1} AND {self.holdout - 1}"

    @property
    def in_holdout(self) -> str:
        return f"season = {self.holdout}"

    @property
    def in_current(self) -> str:
        return f"season = {self.current}"


SEASONS = SeasonSplit()
