-- uses: canonical_matchups, parse_seeds
SELECT m.*, coalesce(a.seed_num, 8) AS seed_a, coalesce(b.seed_num, 8) AS seed_b,
       1 / (1 + exp(-0.15 * (seed_b - seed_a))) AS seed_prob
FROM canonical_matchups m
LEFT JOIN parse_seeds a
       ON a.league_id = m.league_id AND a.season = m.season AND a.team_id = team_a
LEFT JOIN parse_seeds b
       ON b.league_id = m.league_id AND b.season = m.season AND b.team_id = team_b
