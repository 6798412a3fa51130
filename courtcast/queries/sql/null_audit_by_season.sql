-- uses: canonical_matchups, team_a_features, team_b_features
WITH gaps AS (
    SELECT season, COLUMNS('^[ab]_.+') IS NULL
    FROM canonical_matchups
    LEFT JOIN team_a_features USING (league_id, season, team_a)
    LEFT JOIN team_b_features USING (league_id, season, team_b)
    WHERE season >= 2003)
SELECT season, column_name, count(*) FILTER (is_null) AS null_count,
       count(*) OVER (PARTITION BY season) AS columns_with_nulls, count(*) AS row_count
FROM (UNPIVOT gaps ON COLUMNS('^[ab]_.+') INTO NAME column_name VALUE is_null)
GROUP BY season, column_name HAVING null_count > 0
