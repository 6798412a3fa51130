-- uses: clipped_forecasts
SELECT concat_ws('_', season, team_a, team_b) AS pair_id, coalesce(p, 0.5) AS pred
FROM clipped_forecasts WHERE season = 2026
