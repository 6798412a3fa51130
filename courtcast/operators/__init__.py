"""DataFrame transformations. Every key includes ``league_id`` to keep leagues isolated."""

LEAGUE_SEASON = ["league_id", "season"]
TEAM_SEASON = [*LEAGUE_SEASON, "team_id"]
PAIR = [*LEAGUE_SEASON, "team_a", "team_b"]
