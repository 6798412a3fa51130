WITH lines AS (
    SELECT DISTINCT line_id, raw_line, string_split(raw_line, ',') AS f FROM result_feed),
judged AS (
    SELECT line_id, f, CASE
        WHEN raw_line IS NULL OR regexp_full_match(raw_line, ' *') THEN 'blank'
        WHEN f[1] = 'game_id' THEN 'header'
        WHEN len(f) != 10 THEN 'field_count'
        WHEN NOT regexp_full_match(raw_line, '([0-9]*,){8}[^,]*,[0-9]*')
          OR list_bool_or([x != '' AND try_cast(x AS BIGINT) IS NULL
                           FOR x IN list_select(f, [1, 2, 5, 7])])
          OR list_bool_or([x != '' AND try_cast(x AS INT) IS NULL
                           FOR x IN list_select(f, [3, 4, 6, 8, 10])]) THEN 'bad_number'
        WHEN list_contains(list_select(f, [1, 2, 3, 4, 5, 7]), '') THEN 'missing_key'
        WHEN try_cast(f[5] AS BIGINT) = try_cast(f[7] AS BIGINT) THEN 'same_team'
        ELSE 'ok' END AS status
    FROM lines)
SELECT line_id, status, v[1]::BIGINT AS game_id, v[2]::BIGINT AS league_id, v[3]::INT AS season,
       v[4]::INT AS day_num, v[5]::BIGINT AS w_team_id, v[6]::INT AS w_score,
       v[7]::BIGINT AS l_team_id, v[8]::INT AS l_score, v[9]::VARCHAR AS w_loc,
       v[10]::INT AS num_ot
FROM (SELECT *, CASE WHEN status = 'ok' THEN [nullif(x, '') FOR x IN f] END AS v FROM judged)
