-- uses: clipped_forecasts
WITH spans AS (
    SELECT season, CASE WHEN min(p) = max(p) THEN 0.5 ELSE 0 END AS pad,
           min(p) - pad AS low, max(p) + pad AS high
    FROM clipped_forecasts WHERE p IS NOT NULL GROUP BY season),
bins AS (
    SELECT season, k::INT AS bin_no, low + (high - low) * k / 30 AS lower_edge,
           low + (high - low) * (k + 1) / 30 AS upper_edge
    FROM (SELECT *, unnest(range(30)) AS k FROM spans))
SELECT bins.*,
       count(*) FILTER (p >= lower_edge - 1e-9 AND (p < upper_edge - 1e-9 OR bin_no = 29))
         AS pred_count
FROM bins JOIN clipped_forecasts USING (season)
GROUP BY ALL
