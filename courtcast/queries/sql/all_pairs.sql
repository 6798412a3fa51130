WITH members AS (
    SELECT league_id, team_id, season
    FROM (SELECT *, unnest([2022, 2023, 2024, 2025, 2026]) AS season FROM teams)
    WHERE season BETWEEN coalesce(first_season, season) AND coalesce(last_season, season))
SELECT concat_ws('_', season, a.team_id, b.team_id) AS pair_id, league_id,
       CASE WHEN season = 2026 THEN 2 ELSE 1 END AS stage, season, a.team_id AS team_a,
       b.team_id AS team_b, 0.5::DOUBLE AS pred
FROM members a JOIN members b USING (league_id, season)
WHERE a.team_id < b.team_id
