-- uses: team_game_log
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY league_id, season, team_id
                                 ORDER BY day_num, game_id)::INT AS game_no
    FROM team_game_log)
SELECT league_id, season, team_id, game_no, game_id, day_num, won,
       (sum(won) OVER recent)::BIGINT AS recent_wins, count(*) OVER recent AS recent_games,
       avg(won) OVER recent AS recent_form
FROM numbered
WINDOW recent AS (PARTITION BY league_id, season, team_id ORDER BY game_no ROWS 9 PRECEDING)
