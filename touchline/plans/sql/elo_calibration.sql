SELECT season, least(floor(10 * expected_home), 9)::INT AS band, count(*) AS n_matches,
       avg(expected_home) AS mean_expected,
       avg((ftr = 'H')::INT) + avg((ftr = 'D')::INT) / 2 AS mean_score,
       avg((ftr = 'H')::INT) AS home_share,
       avg((ftr = 'D')::INT) AS draw_share,
       avg((ftr = 'A')::INT) AS away_share
FROM ${elo_prematch}
JOIN ${clean_matches} USING (match_id)
GROUP BY ALL
