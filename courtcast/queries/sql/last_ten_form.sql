-- uses: rolling_form
SELECT league_id, season, team_id, arg_max(recent_form, game_no) AS last10_win_pct
FROM rolling_form GROUP BY ALL
