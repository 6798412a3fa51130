-- uses: scored_games
SELECT league_id, season, count(*) AS games, -avg(y * ln(p) + (1 - y) * ln(1 - p)) AS log_loss,
       avg(((p >= 0.5) = (y = 1))::INT) AS accuracy, avg((p - y) ** 2) AS brier_score
FROM scored_games GROUP BY ALL
