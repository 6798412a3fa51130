SELECT 'teams' AS table_name, count(*) AS row_count, 5 AS column_count, NULL::INT AS min_season,
       NULL::INT AS max_season
FROM teams
UNION ALL SELECT 'season_games', count(*), 11, min(season), max(season) FROM season_games
UNION ALL SELECT 'box_scores', count(*), 32, min(season), max(season) FROM box_scores
UNION ALL SELECT 'tourney_games', count(*), 10, min(season), max(season) FROM tourney_games
UNION ALL SELECT 'tourney_field', count(*), 4, min(season), max(season) FROM tourney_field
UNION ALL SELECT 'team_rankings', count(*), 6, min(season), max(season) FROM team_rankings
UNION ALL SELECT 'pair_list', count(*), 4, NULL, NULL FROM pair_list
UNION ALL SELECT 'forecasts', count(*), 5, min(season), max(season) FROM forecasts
