SELECT game_id, league_id, season, least(w_team_id, l_team_id) AS team_a,
       greatest(w_team_id, l_team_id) AS team_b, (w_team_id < l_team_id)::INT AS team1_won
FROM tourney_games
