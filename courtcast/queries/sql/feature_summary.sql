-- uses: training_features
SELECT feature, count(*) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS stddev_value,
       min(x) AS min_value, max(x) AS max_value
FROM (UNPIVOT (SELECT COLUMNS('^diff_.+')::DOUBLE FROM training_features)
      ON COLUMNS(*) INTO NAME feature VALUE x)
GROUP BY feature
