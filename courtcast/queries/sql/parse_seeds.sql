WITH checked AS (
    SELECT *, CASE WHEN regexp_full_match(berth, '[WXYZ](0[1-9]|1[0-6])[ab]?')
                   THEN berth END AS code
    FROM tourney_field)
SELECT league_id, season, team_id, berth AS seed, code[1] AS seed_region,
       code[2:3]::INT AS seed_num, nullif(code[4:], '') AS play_in,
       CASE code[1] WHEN 'W' THEN 'West' WHEN 'X' THEN 'East' WHEN 'Y' THEN 'South'
                    WHEN 'Z' THEN 'Midwest' ELSE 'Unknown' END AS region
FROM checked
