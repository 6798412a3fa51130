-- uses: unfilled_team_features
SELECT league_id, season, team_id AS team_b,
       COLUMNS(* EXCLUDE (league_id, season, team_id, seed, seed_region)) AS 'b_\0'
FROM unfilled_team_features
