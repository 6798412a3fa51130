SELECT *, 1 - pred AS team_b_prob,
       CASE WHEN pred >= 0.5 THEN team_a WHEN pred < 0.5 THEN team_b END AS winner_id,
       CASE WHEN pred > 0.5 THEN team_a WHEN pred <= 0.5 THEN team_b END AS strict_winner_id,
       0.5 + abs(pred - 0.5) AS confidence
FROM forecasts
