-- uses: unfilled_team_features
SELECT column_name, count(*) FILTER (is_null) AS null_count, count(*) AS row_count
FROM (UNPIVOT (SELECT COLUMNS(*) IS NULL FROM unfilled_team_features)
      ON COLUMNS(*) INTO NAME column_name VALUE is_null)
GROUP BY column_name HAVING null_count > 0
