-- uses: parse_seeds
SELECT s.league_id, season, team_id, team_name, seed, seed_region AS region_code, seed_num
FROM parse_seeds s JOIN teams USING (team_id)
WHERE season = 2026
