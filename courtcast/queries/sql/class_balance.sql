-- uses: season_split
SELECT coalesce(s.split_name, 'all') AS split_name, count(*) AS row_count,
       min(season) AS min_season, max(season) AS max_season, avg(team1_won) AS mean_label
FROM season_split s GROUP BY ROLLUP (s.split_name) HAVING count(*) > 0
