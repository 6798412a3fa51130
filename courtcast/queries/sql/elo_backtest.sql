-- uses: elo_ratings, seed_baseline
WITH rated AS (
    SELECT g.season, team1_won AS y, seed_prob AS s,
           coalesce(b.elo_rating, 1500) - coalesce(a.elo_rating, 1500) AS deficit,
           least(greatest(1 / (1 + pow(10, deficit / 400)), 0.001), 0.999) AS p
    FROM seed_baseline g
    LEFT JOIN elo_ratings a
           ON a.league_id = g.league_id AND a.season = g.season AND a.team_id = team_a
    LEFT JOIN elo_ratings b
           ON b.league_id = g.league_id AND b.season = g.season AND b.team_id = team_b)
SELECT season, count(*) AS games,
       -avg(y * ln(p) + (1 - y) * ln(1 - p)) AS elo_log_loss, avg((p - y) ** 2) AS elo_brier,
       -avg(y * ln(s) + (1 - y) * ln(1 - s)) AS seed_log_loss, avg((s - y) ** 2) AS seed_brier
FROM rated GROUP BY season
