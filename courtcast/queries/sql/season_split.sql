-- uses: canonical_matchups
SELECT *, CASE WHEN season <= 2022 THEN 'train' WHEN season <= 2024 THEN 'validation'
               WHEN season = 2025 THEN 'holdout' ELSE 'unused' END AS split_name
FROM canonical_matchups WHERE season >= 2003
