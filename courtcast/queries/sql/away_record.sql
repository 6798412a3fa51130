-- uses: team_game_log
SELECT league_id, season, team_id, sum(won)::BIGINT AS away_wins, count(*) AS away_games,
       sum(won) / count(*) AS away_win_pct
FROM team_game_log WHERE venue = 'A' GROUP BY ALL
