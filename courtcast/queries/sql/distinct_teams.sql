-- uses: parse_pair_ids
SELECT league_id, season, team_id, count(DISTINCT pair_id) AS pairs
FROM (SELECT *, unnest([team_a, team_b]) AS team_id FROM parse_pair_ids WHERE status != 'malformed')
GROUP BY ALL
