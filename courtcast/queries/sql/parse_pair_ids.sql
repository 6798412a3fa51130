WITH parts AS (
    SELECT *, CASE WHEN regexp_full_match(pair_id, '[0-9]{4}(_[0-9]{1,18}){2}')
                   THEN string_split(pair_id, '_') END::BIGINT[] AS n
    FROM pair_list)
SELECT pair_id, league_id, stage,
       CASE WHEN n IS NULL THEN 'malformed' WHEN n[2] = n[3] THEN 'same_team'
            WHEN n[2] > n[3] THEN 'reversed' ELSE 'ok' END AS status,
       n[1]::INT AS season, n[2] AS team_a, n[3] AS team_b,
       n[1] || '_' || least(n[2], n[3]) || '_' || greatest(n[2], n[3]) AS canonical_id
FROM parts
