-- uses: scored_games
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY season, is_model ORDER BY p)
                + (count(*) OVER (PARTITION BY season, is_model, p) - 1) / 2 AS mean_rank
    FROM (SELECT season, y, p, true AS is_model FROM scored_games
          UNION ALL SELECT season, y, seed_prob, false FROM scored_games)),
graded AS (
    SELECT season, is_model,
           [-avg(y * ln(p) + (1 - y) * ln(1 - p)), avg(((p >= 0.5) = (y = 1))::INT),
            avg((p - y) ** 2),
            (sum(y * mean_rank) - sum(y) * (sum(y) + 1) / 2) / nullif(sum(y) * sum(1 - y), 0)] AS v
    FROM ranked GROUP BY season, is_model)
SELECT season, unnest(['log_loss', 'accuracy', 'brier_score', 'auc_roc']) AS metric,
       unnest(m.v) AS model_value, unnest(s.v) AS seed_baseline,
       unnest([ln(2), 0.5, 0.25, 0.5]) AS random_baseline
FROM graded m JOIN graded s USING (season)
WHERE m.is_model AND NOT s.is_model
