-- uses: slot_claims, ordered_chances
WITH RECURSIVE backing AS (
    SELECT entry_id, league_id, season, winner_id AS team_id, max(round_no) AS backed
    FROM bracket_picks WHERE round_no BETWEEN 0 AND 6 GROUP BY ALL),
games AS (
    SELECT entry_id, league_id, season, -1 AS round_no, 2 * slot + claim - 2 AS game_no,
           NULL::BIGINT AS team1_id, NULL::BIGINT AS team2_id, NULL::DOUBLE AS p, 0 AS backers,
           {id: team_id, backed: coalesce(backed, -1)} AS winner
    FROM (SELECT DISTINCT entry_id, league_id, season FROM bracket_picks)
    JOIN slot_claims USING (league_id, season)
    LEFT JOIN backing USING (entry_id, league_id, season, team_id)
    WHERE claim <= 2
    UNION ALL
    SELECT entry_id, league_id, season, round_no, game_no, team1_id, team2_id,
           coalesce(chance, 0.5), (one.backed >= round_no)::INT + (two.backed >= round_no)::INT,
           CASE WHEN team1_id IS NULL THEN two
                WHEN one.backed >= round_no AND two.backed < round_no THEN one
                WHEN two.backed >= round_no AND one.backed < round_no OR chance < 0.5 THEN two
                ELSE one END
    FROM (SELECT *, one.id AS team1_id, two.id AS team2_id
          FROM (SELECT entry_id, league_id, season, round_no + 1 AS round_no,
                       (game_no + 1) // 2 AS game_no, max(winner) FILTER (game_no % 2 = 1) AS one,
                       max(winner) FILTER (game_no % 2 = 0) AS two
                FROM games WHERE round_no < 6 GROUP BY 1, 2, 3, 4, 5))
    LEFT JOIN ordered_chances USING (league_id, season, team1_id, team2_id))
SELECT entry_id, league_id, season, round_no, game_no::INT AS game_no, team1_id, team2_id,
       round(p::DECIMAL(18, 12), 4)::DOUBLE AS team1_win_prob, winner.id AS winner_id,
       ['forecast', 'pick', 'conflict'][backers + 1] AS decided_by
FROM games WHERE team1_id IS NOT NULL AND team2_id IS NOT NULL
