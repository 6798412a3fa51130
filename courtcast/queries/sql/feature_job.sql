-- uses: team_season_features, training_features, scoring_features
SELECT table_name, season, count(*) AS row_count, column_count, sum(wins)::BIGINT AS wins_total,
       sum(elo_rating) AS elo_total
FROM (SELECT 'team_season_features' AS table_name, 31 AS column_count, season, wins, elo_rating
      FROM team_season_features
      UNION ALL SELECT 'training_features', 84, season, a_wins, a_elo_rating FROM training_features
      UNION ALL SELECT 'scoring_features', 84, season, a_wins, a_elo_rating FROM scoring_features)
GROUP BY ALL
