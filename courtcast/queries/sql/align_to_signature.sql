-- uses: team_season_features
SELECT league_id, season, team_id, seed_num::DOUBLE AS seed_num,
       round_even(avg_rank, 0)::BIGINT AS avg_rank, wins::INT AS wins, 0 AS coach_years,
       away_win_pct, rank_count::DOUBLE AS rank_count
FROM team_season_features
