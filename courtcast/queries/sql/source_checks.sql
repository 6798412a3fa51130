-- uses: parse_seeds
SELECT 'repeated_game' AS check_name, count(*) AS rows_checked,
       count(*) - count(DISTINCT game_id) AS rows_failed
FROM season_games
UNION ALL
SELECT 'missing_score', count(*), count(*) FILTER (w_score IS NULL OR l_score IS NULL)
FROM season_games
UNION ALL
SELECT 'winner_not_ahead', count(*), count(*) FILTER (w_score <= l_score) FROM season_games
UNION ALL
SELECT 'bad_venue', count(*), count(*) FILTER (coalesce(w_loc, '') NOT IN ('H', 'A', 'N'))
FROM season_games
UNION ALL
SELECT 'unknown_team', count(*), count(*) FILTER (w.team_id IS NULL OR l.team_id IS NULL)
FROM season_games
LEFT JOIN teams w ON w.team_id = w_team_id
LEFT JOIN teams l ON l.team_id = l_team_id
UNION ALL
SELECT 'box_without_game', count(*),
       count(*) FILTER (game_id NOT IN (SELECT game_id FROM season_games))
FROM box_scores
UNION ALL
SELECT 'box_score_mismatch', count(*),
       count(*) FILTER (2::BIGINT * w_fgm + w_fgm3 + w_ftm != w_score
                        OR 2::BIGINT * l_fgm + l_fgm3 + l_ftm != l_score)
FROM box_scores
LEFT JOIN (SELECT DISTINCT game_id, w_score, l_score FROM season_games) USING (game_id)
UNION ALL
SELECT 'invalid_berth', count(*), count(*) - count(seed_num) FROM parse_seeds
UNION ALL
SELECT 'team_not_drawn', count(*), count(*) FILTER (w.team_id IS NULL OR l.team_id IS NULL)
FROM tourney_games g
LEFT JOIN tourney_field w
       ON w.league_id = g.league_id AND w.season = g.season AND w.team_id = w_team_id
LEFT JOIN tourney_field l
       ON l.league_id = g.league_id AND l.season = g.season AND l.team_id = l_team_id
UNION ALL
SELECT 'unknown_ranked_team', count(*), count(*) FILTER (team_id NOT IN (SELECT team_id FROM teams))
FROM team_rankings
