WITH both_orders AS (
    SELECT league_id, team_a AS team1_id, team_b AS team2_id, pred
    FROM forecasts WHERE season = 2026
    UNION ALL SELECT league_id, team_b, team_a, 1 - pred FROM forecasts WHERE season = 2026),
answers AS (
    SELECT o.*, a.team_name AS team1_name, b.team_name AS team2_name
    FROM both_orders o JOIN teams a ON a.team_id = team1_id JOIN teams b ON b.team_id = team2_id
    WHERE pred IS NOT NULL)
SELECT DISTINCT request_id, league_id, team1_id, team2_id,
       CASE WHEN team1_id IS NULL OR team2_id IS NULL THEN 'invalid'
            WHEN pred IS NULL THEN 'not_found' ELSE 'ok' END AS status,
       pred, team1_name, team2_name
FROM matchup_requests LEFT JOIN answers USING (league_id, team1_id, team2_id)
