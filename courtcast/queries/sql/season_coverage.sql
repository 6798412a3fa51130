SELECT table_name, season, count(*) AS row_count, count(DISTINCT league_id) AS leagues,
       len(list_distinct(list(w_team_id) || list(l_team_id))) AS team_count
FROM (SELECT 'season_games' AS table_name, * EXCLUDE (loaded_at) FROM season_games
      UNION ALL SELECT 'tourney_games', * FROM tourney_games)
GROUP BY table_name, season
