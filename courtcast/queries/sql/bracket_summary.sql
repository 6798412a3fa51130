-- uses: knockout_bracket, parse_seeds
WITH champions AS (
    SELECT league_id, season, arg_max(winner_id, round_no) AS champion_id
    FROM knockout_bracket GROUP BY ALL)
SELECT g.league_id, g.season, round_no, region,
       ['Play-in', 'Round of 64', 'Round of 32', 'Sweet 16', 'Elite 8', 'Final Four',
        'Championship'][round_no + 1] AS round_name,
       count(*) AS games, champion_id, team_name AS champion_name
FROM knockout_bracket g
JOIN champions USING (league_id, season)
JOIN parse_seeds s ON s.league_id = g.league_id AND s.season = g.season AND s.team_id = team1_id
LEFT JOIN teams t ON t.team_id = champion_id
GROUP BY ALL
