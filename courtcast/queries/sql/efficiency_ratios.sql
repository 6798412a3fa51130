-- uses: box_score_averages
SELECT league_id, season, team_id,
       CASE WHEN avg_fga > 0 THEN avg_fgm / avg_fga ELSE 0 END AS fg_pct,
       CASE WHEN avg_fga3 > 0 THEN avg_fgm3 / avg_fga3 ELSE 0 END AS fg3_pct,
       CASE WHEN avg_fta > 0 THEN avg_ftm / avg_fta ELSE 0 END AS ft_pct,
       CASE WHEN avg_to > 0 THEN avg_ast / avg_to ELSE 1 END AS ast_to_ratio,
       avg_or + avg_dr AS total_rebounds
FROM box_score_averages
