SELECT season, next_season, count(*) AS n_pairs, avg(abs(ga_p90 - next_ga_p90)) AS mae,
       CASE WHEN count(DISTINCT next_ga_p90) > 1
            THEN 1 - avg((ga_p90 - next_ga_p90) ** 2) / var_pop(next_ga_p90) END AS r2
FROM ${player_season_pairs}
WHERE age IS NOT NULL
GROUP BY ALL
