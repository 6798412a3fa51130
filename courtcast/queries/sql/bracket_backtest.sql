-- uses: knockout_bracket
WITH predicted AS (
    SELECT league_id, season, count(*) AS predicted_games,
           arg_max(winner_id, round_no) AS predicted_champion
    FROM knockout_bracket GROUP BY ALL),
actual AS (
    SELECT league_id, season, count(*) AS actual_games,
           last(w_team_id ORDER BY day_num, game_id) AS actual_champion
    FROM tourney_games GROUP BY ALL),
shared AS (
    SELECT league_id, season, count(*) AS picks
    FROM (SELECT league_id, season, winner_id FROM knockout_bracket
          INTERSECT ALL SELECT league_id, season, w_team_id FROM tourney_games)
    GROUP BY ALL)
SELECT league_id, season, predicted_games, actual_games, coalesce(picks, 0) AS correct_picks,
       predicted_champion, actual_champion, predicted_champion = actual_champion AS champion_correct
FROM predicted JOIN actual USING (league_id, season) LEFT JOIN shared USING (league_id, season)
