SELECT experiment_name,
       row_number() OVER (PARTITION BY experiment_name
                          ORDER BY val_log_loss NULLS LAST, run_id)::INT AS place,
       * EXCLUDE (experiment_name, params)
FROM past_trials
