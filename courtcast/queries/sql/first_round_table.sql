-- uses: enrich_predictions, parse_seeds
SELECT e.* EXCLUDE (pair_id, season), a.region, 1 AS round_no, a.seed_num AS seed_a,
       b.seed_num AS seed_b,
       CASE WHEN pred >= 0.5 THEN team_a WHEN pred < 0.5 THEN team_b END AS winner_id,
       0.5 + abs(pred - 0.5) AS confidence
FROM enrich_predictions e
JOIN parse_seeds a
  ON a.league_id = e.league_id AND a.season = e.season AND a.team_id = team_a
JOIN parse_seeds b
  ON b.league_id = e.league_id AND b.season = e.season AND b.team_id = team_b
WHERE e.season = 2026 AND a.seed_region = b.seed_region AND a.seed_num + b.seed_num = 17
