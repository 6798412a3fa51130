-- uses: final_ranks
SELECT league_id, season, team_id, count(*) AS systems, avg(final_rank) AS avg_rank,
       min(final_rank) AS best_rank, median(final_rank::DOUBLE) AS median_rank
FROM final_ranks GROUP BY ALL
