SELECT DISTINCT ON (experiment_name, scope)
       experiment_name, scope, run_id, model_type, params, val_log_loss, val_accuracy,
       model_type || ' (val_log_loss=' || round(val_log_loss::DECIMAL(30, 12), 4) || ')'
         AS model_description
FROM (SELECT *, 'all' AS scope FROM past_trials
      UNION ALL
      SELECT *, 'trees' FROM past_trials WHERE model_type IN ('boosted_trees', 'random_forest'))
WHERE val_log_loss IS NOT NULL
ORDER BY val_log_loss, run_id
