SELECT league_id, season, team_id, avg(ordinal_rank) AS avg_rank, min(ordinal_rank) AS best_rank,
       count(*) AS rank_count
FROM team_rankings GROUP BY ALL
