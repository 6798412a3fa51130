SELECT f.league_id, concat_ws('_', f.season, team_a, team_b) AS pair_id, f.season, team_a, team_b,
       a.team_name AS team_a_name, b.team_name AS team_b_name, sa.berth AS team_a_seed,
       sb.berth AS team_b_seed, pred
FROM forecasts f
LEFT JOIN teams a ON a.team_id = team_a
LEFT JOIN teams b ON b.team_id = team_b
LEFT JOIN tourney_field sa
       ON sa.league_id = f.league_id AND sa.season = f.season AND sa.team_id = team_a
LEFT JOIN tourney_field sb
       ON sb.league_id = f.league_id AND sb.season = f.season AND sb.team_id = team_b
