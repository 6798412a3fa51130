SELECT league_id, season, team_id, system_name, ordinal_rank AS final_rank
FROM team_rankings
WHERE ordinal_rank IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY league_id, season, team_id, system_name
                           ORDER BY ranking_day DESC, ordinal_rank) = 1
