-- uses: team_game_log
WITH RECURSIVE links AS (
    SELECT DISTINCT league_id, season, team_id, opponent_id FROM team_game_log),
reach AS (
    SELECT league_id, season, team_id, team_id AS origin FROM links
    UNION
    SELECT league_id, season, opponent_id, origin
    FROM reach JOIN links USING (league_id, season, team_id)
    WHERE origin < opponent_id),
labelled AS (SELECT league_id, season, team_id, min(origin) AS group_id FROM reach GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY league_id, season, group_id) AS group_size FROM labelled
