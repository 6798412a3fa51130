-- uses: unfilled_team_features
SELECT league_id, season, team_id, seed, seed_region,
       coalesce(COLUMNS(* EXCLUDE (league_id, season, team_id, seed, seed_region)), 0)
FROM unfilled_team_features
