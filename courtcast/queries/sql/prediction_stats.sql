-- uses: clipped_forecasts
SELECT league_id, season, count(*) AS pairs, count(*) - count(p) AS null_preds, avg(p) AS mean_pred,
       stddev_pop(p) AS stddev_pred, min(p) AS min_pred, max(p) AS max_pred
FROM clipped_forecasts GROUP BY ALL
