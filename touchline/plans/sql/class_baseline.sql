WITH split AS MATERIALIZED (FROM ${temporal_split}),
counts AS (
    SELECT league, scope_name, count(*) AS n_rows,
           count(*) FILTER (ftr = 'H') AS n_home,
           count(*) FILTER (ftr = 'D') AS n_draw,
           count(*) FILTER (ftr = 'A') AS n_away
    FROM (
        SELECT *, 'all' AS scope_name FROM split
        UNION ALL
        SELECT *, 'test' FROM split WHERE split_name = 'test'
    )
    GROUP BY ALL
)
SELECT *,
       CASE greatest(n_home, n_draw, n_away) WHEN n_away THEN 'A' WHEN n_draw THEN 'D' ELSE 'H' END
           AS majority_class,
       greatest(n_home, n_draw, n_away) / n_rows AS baseline
FROM counts
