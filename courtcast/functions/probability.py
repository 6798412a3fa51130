"""Expressions for win probabilities and per-game evaluation metrics."""

from courtcast.functions import double

# Minimum distance from 0 and 1 for published probabilities and for trial comparison, respectively.
SUBMISSION_CLIP_EPSILON = 1e-3
TRIAL_CLIP_EPSILON = 1e-6

# Default win probability for a matchup with no data.
NEUTRAL_WIN_PROBABILITY = 0.5

# Seed baseline: log odds per unit of seed difference, and the default for unseeded teams.
SEED_SLOPE = 0.15
DEFAULT_SEED = 8

# A lead of this many Elo points multiplies the odds of winning by ten.
ELO_SCALE = 400


def clip_probability(p: str, epsilon: float = SUBMISSION_CLIP_EPSILON) -> str:
    """Clip ``p`` to ``[epsilon, 1 - epsilon]`` so that its log is finite. Nulls are preserved."""
    return f"if({p} IS NULL, NULL, least(greatest({p}, {double(epsilon)}), {double(1 - epsilon)}))"


def sigmoid(log_odds: str) -> str:
    """Convert log odds to a probability."""
    return f"(1 / (1 + exp(-({log_odds}))))"


def seed_win_probability(seed: str, opponent_seed: str) -> str:
    """Estimate the win probability from the seed difference only."""
    return sigmoid(f"{double(SEED_SLOPE)} * ({opponent_seed} - {seed})")


def elo_win_probability(rating: str, opponent_rating: str, advantage: str = "0") -> str:
    """Compute the Elo win probability, adding ``advantage`` rating points for the venue."""
    return f"(1 / (1 + pow(10, (({opponent_rating}) - ({rating}) - ({advantage})) / {ELO_SCALE})))"


def log_loss(p: str, won: str) -> str:
    """Compute the negative log-likelihood of the observed outcome."""
    return f"-ln(if({won} = 1, {p}, 1 - {p}))"


def squared_error(p: str, won: str) -> str:
    """Compute the per-game squared error used in the Brier score."""
    return f"(({p} - {won}) * ({p} - {won}))"


def is_hit(p: str, won: str) -> str:
    """Return 1 if the predicted winner won, else 0. ``p = 0.5`` predicts the first team."""
    return f"int(({p} >= {double(NEUTRAL_WIN_PROBABILITY)}) = ({won} = 1))"
