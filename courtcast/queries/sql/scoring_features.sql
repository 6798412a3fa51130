-- uses: parse_pair_ids, team_a_features, team_b_features
WITH sides AS (
    SELECT p.* EXCLUDE (status, canonical_id), coalesce(COLUMNS('^[ab]_.+'), 0)
    FROM parse_pair_ids p
    LEFT JOIN team_a_features USING (league_id, season, team_a)
    LEFT JOIN team_b_features USING (league_id, season, team_b)
    WHERE status != 'malformed')
SELECT *,
       a_wins - b_wins AS diff_wins, a_losses - b_losses AS diff_losses,
       a_games - b_games AS diff_games, a_win_pct - b_win_pct AS diff_win_pct,
       a_avg_pts_scored - b_avg_pts_scored AS diff_avg_pts_scored,
       a_avg_pts_allowed - b_avg_pts_allowed AS diff_avg_pts_allowed,
       a_avg_margin - b_avg_margin AS diff_avg_margin,
       a_away_win_pct - b_away_win_pct AS diff_away_win_pct, a_fg_pct - b_fg_pct AS diff_fg_pct,
       a_fg3_pct - b_fg3_pct AS diff_fg3_pct, a_ft_pct - b_ft_pct AS diff_ft_pct,
       a_avg_or - b_avg_or AS diff_avg_or, a_avg_dr - b_avg_dr AS diff_avg_dr,
       a_total_rebounds - b_total_rebounds AS diff_total_rebounds,
       a_avg_ast - b_avg_ast AS diff_avg_ast, a_avg_to - b_avg_to AS diff_avg_to,
       a_ast_to_ratio - b_ast_to_ratio AS diff_ast_to_ratio, a_avg_stl - b_avg_stl AS diff_avg_stl,
       a_avg_blk - b_avg_blk AS diff_avg_blk, a_avg_pf - b_avg_pf AS diff_avg_pf,
       a_elo_rating - b_elo_rating AS diff_elo_rating,
       a_last10_win_pct - b_last10_win_pct AS diff_last10_win_pct,
       a_seed_num::BIGINT - b_seed_num AS diff_seed_num, a_avg_rank - b_avg_rank AS diff_avg_rank,
       a_best_rank::BIGINT - b_best_rank AS diff_best_rank,
       a_rank_count - b_rank_count AS diff_rank_count
FROM sides
