WITH latest AS (
    SELECT * FROM past_evaluations
    QUALIFY rank() OVER (PARTITION BY experiment_name ORDER BY eval_date DESC, eval_id DESC) = 1)
SELECT experiment_name, eval_id, eval_date, max(model_name) AS model_name,
       max(holdout_season) AS holdout_season,
       max(model_value) FILTER (metric = 'log_loss') AS log_loss,
       max(model_value) FILTER (metric = 'accuracy') AS accuracy,
       max(model_value) FILTER (metric = 'brier_score') AS brier_score,
       max(model_value) FILTER (metric = 'auc_roc') AS auc_roc,
       max(random_baseline) FILTER (metric = 'log_loss') AS baseline_log_loss,
       CASE WHEN log_loss != 0 AND baseline_log_loss != 0
            THEN (baseline_log_loss - log_loss) / baseline_log_loss * 100 END AS improvement_pct
FROM latest GROUP BY experiment_name, eval_id, eval_date
