-- uses: scored_games
SELECT season, len([k FOR k IN range(1, 10) IF p > k / 10 + 1e-9])::INT AS bin_no,
       count(*) AS games, avg(p) AS mean_pred, avg(y) AS positive_share
FROM scored_games GROUP BY 1, 2
