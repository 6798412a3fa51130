-- uses: feed_parse
WITH latest AS (
    SELECT * EXCLUDE (line_id, status, received_at)
    FROM feed_parse JOIN (SELECT DISTINCT line_id, received_at FROM result_feed) USING (line_id)
    WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY received_at DESC, line_id DESC) = 1)
SELECT *, CASE WHEN game_id IN (SELECT game_id FROM season_games) THEN 'updated'
               ELSE 'inserted' END AS origin
FROM latest
UNION ALL
SELECT DISTINCT * EXCLUDE (loaded_at), 'kept' FROM season_games ANTI JOIN latest USING (game_id)
