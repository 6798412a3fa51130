-- uses: slot_claims, ordered_chances
WITH RECURSIVE line_up AS (
    SELECT league_id, season, team_id, 2 * slot + claim - 2 AS place
    FROM slot_claims WHERE claim <= 2),
games AS (
    SELECT league_id, season, -1 AS round_no, place AS game_no, NULL::BIGINT AS team1_id,
           NULL::BIGINT AS team2_id, NULL::DOUBLE AS p, team_id AS winner_id
    FROM line_up
    UNION ALL
    SELECT league_id, season, round_no, game_no, team1_id, team2_id, coalesce(chance, 0.5),
           CASE WHEN team1_id IS NULL OR chance < 0.5 THEN team2_id ELSE team1_id END
    FROM (SELECT league_id, season, round_no + 1 AS round_no, (game_no + 1) // 2 AS game_no,
                 max(winner_id) FILTER (game_no % 2 = 1) AS team1_id,
                 max(winner_id) FILTER (game_no % 2 = 0) AS team2_id
          FROM games WHERE round_no < 6 GROUP BY 1, 2, 3, 4)
    LEFT JOIN ordered_chances USING (league_id, season, team1_id, team2_id))
SELECT league_id, season, round_no, game_no::INT AS game_no, team1_id, team2_id,
       round(p::DECIMAL(18, 12), 4)::DOUBLE AS team1_win_prob, winner_id
FROM games WHERE team1_id IS NOT NULL AND team2_id IS NOT NULL
