-- uses: parse_seeds
SELECT *,
       16 * (strpos('WXYZ', seed_region) - 1)
         + list_position([1, 16, 8, 9, 5, 12, 4, 13, 6, 11, 3, 14, 7, 10, 2, 15], seed_num) AS slot,
       row_number() OVER (PARTITION BY league_id, season, seed_region, seed_num
                          ORDER BY seed, team_id) AS claim
FROM parse_seeds WHERE seed_num IS NOT NULL
