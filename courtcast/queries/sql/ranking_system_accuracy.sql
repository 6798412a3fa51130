-- uses: final_ranks
SELECT w.system_name, count(*) AS games,
       count(*) FILTER (w.final_rank < l.final_rank) AS correct,
       count(*) FILTER (w.final_rank = l.final_rank) AS tied,
       (correct + tied / 2) / games AS accuracy
FROM tourney_games g
JOIN final_ranks w ON w.league_id = g.league_id AND w.season = g.season AND w.team_id = g.w_team_id
JOIN final_ranks l ON l.league_id = g.league_id AND l.season = g.season AND l.team_id = g.l_team_id
                  AND l.system_name = w.system_name
GROUP BY w.system_name
