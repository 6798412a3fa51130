-- uses: team_game_log
WITH by_outcome AS (
    SELECT league_id, season, team_id, won, count(*) AS n,
           coalesce(avg(pts_scored), 0) AS scored, coalesce(avg(pts_allowed), 0) AS allowed,
           coalesce(avg(pts_scored::BIGINT - pts_allowed), 0) AS margin
    FROM team_game_log GROUP BY ALL)
SELECT league_id, season, team_id, sum(n * won)::BIGINT AS wins,
       sum(n * (1 - won))::BIGINT AS losses, sum(n)::BIGINT AS games,
       sum(n * won) / sum(n) AS win_pct, sum(n * scored) / sum(n) AS avg_pts_scored,
       sum(n * allowed) / sum(n) AS avg_pts_allowed, sum(n * margin) / sum(n) AS avg_margin
FROM by_outcome GROUP BY ALL
