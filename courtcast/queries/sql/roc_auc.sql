-- uses: scored_games
-- The area from the sum of the positives' mean ranks.
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY season ORDER BY p)
                + (count(*) OVER (PARTITION BY season, p) - 1) / 2 AS mean_rank
    FROM scored_games)
SELECT season, sum(y)::BIGINT AS positives, sum(1 - y)::BIGINT AS negatives,
       (sum(y * mean_rank) - positives * (positives + 1) / 2)
         / nullif(positives * negatives, 0) AS auc_roc
FROM ranked GROUP BY season
