-- uses: parse_seeds
SELECT s.league_id, region,
       row_number() OVER (PARTITION BY s.league_id, region
                          ORDER BY seed NULLS LAST, team_id)::INT AS list_position,
       count(*) OVER (PARTITION BY s.league_id, region) AS region_size,
       team_id, team_name, seed, seed_num
FROM parse_seeds s JOIN teams USING (team_id)
WHERE season = 2026
