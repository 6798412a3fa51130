-- uses: slot_claims, ordered_chances
WITH RECURSIVE odds AS (
    SELECT league_id, season, team_id, -1 AS round_no, 2 * slot + claim - 3 AS place,
           1::DOUBLE AS advance_prob
    FROM slot_claims WHERE claim <= 2
    UNION ALL
    SELECT t.league_id, t.season, t.team_id, t.round_no + 1, t.place // 2,
           t.advance_prob * coalesce(sum(o.advance_prob * coalesce(chance, 0.5)), 1)
    FROM odds t
    LEFT JOIN odds o
           ON o.league_id = t.league_id AND o.season = t.season AND o.place = xor(t.place, 1)
    LEFT JOIN ordered_chances c
           ON c.league_id = t.league_id AND c.season = t.season
          AND team1_id = t.team_id AND team2_id = o.team_id
    WHERE t.round_no < 6
    GROUP BY t.league_id, t.season, t.team_id, t.round_no, t.place, t.advance_prob)
SELECT * EXCLUDE (place) FROM odds WHERE round_no >= 0
