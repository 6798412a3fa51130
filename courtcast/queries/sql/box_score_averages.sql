WITH by_outcome AS (
    SELECT league_id, season, w_team_id AS team_id, count(*) AS n,
           coalesce(avg(COLUMNS('^w_([a-z3]+)$')), 0) AS 'mean_\1'
    FROM box_scores GROUP BY 1, 2, 3
    UNION ALL
    SELECT league_id, season, l_team_id, count(*), coalesce(avg(COLUMNS('^l_([a-z3]+)$')), 0)
    FROM box_scores GROUP BY 1, 2, 3)
SELECT league_id, season, team_id, sum(n)::BIGINT AS detail_games,
       sum(n * COLUMNS('^mean_(.+)$')) / sum(n) AS 'avg_\1'
FROM by_outcome GROUP BY 1, 2, 3
