-- uses: enrich_predictions
SELECT league_id, pair_id, pred, team_a_name AS team1_name, team_b_name AS team2_name,
       team_a_seed AS team1_seed, team_b_seed AS team2_seed
FROM enrich_predictions
WHERE season = 2026
  AND team_a IN (SELECT team_id FROM teams) AND team_b IN (SELECT team_id FROM teams)
