-- uses: elo_steps
WITH endings AS (
    SELECT league_id, season, arg_max(ratings, game_no) AS ratings FROM elo_steps GROUP BY ALL),
debuts AS (
    SELECT league_id, team_id, seat, min(season) AS debut
    FROM (SELECT league_id, season, w_team_id AS team_id, w_seat AS seat FROM elo_steps
          UNION ALL SELECT league_id, season, l_team_id, l_seat FROM elo_steps)
    GROUP BY ALL)
SELECT league_id, season, team_id, ratings[seat] AS elo_rating
FROM endings JOIN debuts USING (league_id)
WHERE debut <= season
