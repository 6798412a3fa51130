-- uses: scored_games
SELECT league_id, baseline, count(*) AS games,
       -avg(y * ln(p) + (1 - y) * ln(1 - p)) AS model_log_loss,
       -avg(y * ln(b) + (1 - y) * ln(1 - b)) AS baseline_log_loss,
       (baseline_log_loss - model_log_loss) / baseline_log_loss * 100 AS improvement_pct
FROM (SELECT *, unnest(['seed', 'random']) AS baseline, unnest([seed_prob, 0.5]) AS b
      FROM scored_games)
GROUP BY league_id, baseline
