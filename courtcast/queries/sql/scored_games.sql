-- uses: seed_baseline, clipped_forecasts
SELECT league_id, season, team1_won AS y, p, seed_prob
FROM seed_baseline JOIN clipped_forecasts USING (league_id, season, team_a, team_b)
WHERE p IS NOT NULL
