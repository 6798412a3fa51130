SELECT league_id, season, team_a AS team1_id, team_b AS team2_id, pred AS chance FROM forecasts
UNION ALL
SELECT league_id, season, team_b, team_a, 1 - pred FROM forecasts
