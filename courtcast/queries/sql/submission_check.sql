-- uses: parse_pair_ids
SELECT league_id, stage, count(*) AS asked, count(*) FILTER (status = 'malformed') AS malformed,
       count(*) FILTER (status IN ('reversed', 'same_team')) AS misordered,
       count(*) FILTER (status = 'ok' AND found IS NULL) AS missing,
       count(*) FILTER (status = 'ok' AND found AND pred IS NULL) AS null_pred,
       count(pred) FILTER (status = 'ok') AS covered, covered = asked AS is_complete
FROM parse_pair_ids
LEFT JOIN (SELECT *, true AS found FROM forecasts) USING (league_id, season, team_a, team_b)
GROUP BY league_id, stage
