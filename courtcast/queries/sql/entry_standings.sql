-- uses: bracket_with_picks, bracket_backtest
WITH picked AS (
    SELECT *, row_number() OVER (PARTITION BY entry_id, league_id, season, winner_id) AS win_no
    FROM bracket_with_picks),
won AS (
    SELECT league_id, season, w_team_id AS winner_id, game_id,
           row_number() OVER (PARTITION BY league_id, season, w_team_id) AS win_no
    FROM tourney_games),
graded AS (
    SELECT entry_id, league_id, season, count(game_id) AS correct,
           arg_max(winner_id, round_no) AS champion_id
    FROM picked LEFT JOIN won USING (league_id, season, winner_id, win_no) GROUP BY ALL)
SELECT entry_id, league_id, season, correct AS correct_picks,
       correct - bracket_backtest.correct_picks AS gain,
       champion_id, champion_id = actual_champion AS champion_correct,
       count(*) OVER (PARTITION BY league_id, season) AS entries,
       rank() OVER (PARTITION BY league_id, season ORDER BY correct DESC) AS place
FROM graded JOIN bracket_backtest USING (league_id, season)
