WITH copies AS (SELECT *, count(*) AS n_copies FROM match_results GROUP BY ALL)
SELECT copies.league,
       sum(n_copies)::BIGINT AS n_raw,
       sum(n_copies - 1)::BIGINT AS n_repeats,
       count(*) FILTER (reason = 'bad_date') AS n_bad_date,
       count(*) FILTER (reason = 'no_result') AS n_no_result,
       count(*) FILTER (reason = 'unknown_result') AS n_unknown_result,
       count(*) FILTER (reason = 'bad_teams') AS n_bad_teams,
       count(*) FILTER (reason IS NULL) AS n_clean
FROM copies
LEFT JOIN ${rejected_matches} USING (match_id)
GROUP BY ALL
