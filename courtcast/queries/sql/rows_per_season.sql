-- uses: team_game_log
SELECT 'team_season_features' AS table_name, season,
       count(DISTINCT (league_id, team_id)) AS row_count
FROM team_game_log GROUP BY season
UNION ALL
SELECT 'training_features', season, count(*) FROM tourney_games WHERE season >= 2003 GROUP BY season
