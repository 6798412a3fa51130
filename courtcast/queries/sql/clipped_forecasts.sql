SELECT *, CASE WHEN pred < 0.001 THEN 0.001 WHEN pred > 0.999 THEN 0.999 ELSE pred END AS p
FROM forecasts
