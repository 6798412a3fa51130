-- uses: elo_steps
SELECT league_id, game_no, game_id, season, w_team_id, l_team_id, w_rating, l_rating, expected,
       32 * (1 - expected) AS rating_change
FROM elo_steps
