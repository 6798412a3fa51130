-- uses: parse_seeds
WITH meetings AS (
    SELECT least(w.seed_num, l.seed_num) AS better_seed,
           greatest(w.seed_num, l.seed_num) AS worse_seed, count(*) AS games,
           count(*) FILTER (w.seed_num > l.seed_num) AS upsets
    FROM tourney_games g
    JOIN parse_seeds w
      ON w.league_id = g.league_id AND w.season = g.season AND w.team_id = w_team_id
    JOIN parse_seeds l
      ON l.league_id = g.league_id AND l.season = g.season AND l.team_id = l_team_id
    WHERE w.seed_num != l.seed_num GROUP BY ALL)
SELECT *, 1 - upsets / games AS better_win_share,
       1 / (1 + exp(-0.15 * (worse_seed - better_seed))) AS baseline_prob
FROM meetings
