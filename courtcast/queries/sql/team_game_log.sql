SELECT game_id, league_id, season, day_num, w_team_id AS team_id, l_team_id AS opponent_id,
       1 AS won, w_score AS pts_scored, l_score AS pts_allowed,
       CASE WHEN w_loc IN ('H', 'A') THEN w_loc ELSE 'N' END AS venue
FROM season_games
UNION ALL
SELECT game_id, league_id, season, day_num, l_team_id, w_team_id, 0, l_score, w_score,
       CASE w_loc WHEN 'H' THEN 'A' WHEN 'A' THEN 'H' ELSE 'N' END
FROM season_games
