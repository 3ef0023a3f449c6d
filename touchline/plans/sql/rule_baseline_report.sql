WITH tested AS MATERIALIZED (FROM ${match_features} QUALIFY season = max(season) OVER ()),
guesses AS (
    SELECT 'better_form' AS rule_name, ftr,
           if(round(60 * home_form_pts) >= round(60 * away_form_pts), 'H', 'A') AS guess
    FROM tested
    UNION ALL
    SELECT 'always_home', ftr, 'H' FROM tested
),
counts AS (
    SELECT rule_name, class_name,
           count(*) FILTER (ftr = class_name) AS support,
           count(*) FILTER (guess = class_name) AS n_predicted,
           count(*) FILTER (ftr = class_name AND guess = class_name) AS n_correct,
           count(*) FILTER (ftr = guess) AS n_right,
           count(*) AS n_rows
    FROM (SELECT *, unnest(['A', 'D', 'H']) AS class_name FROM guesses)
    GROUP BY ALL
)
SELECT * EXCLUDE (n_right, n_rows),
       n_correct / greatest(n_predicted, 1) AS class_precision,
       n_correct / greatest(support, 1) AS recall,
       2 * n_correct / greatest(n_predicted + support, 1) AS f1,
       n_right / n_rows AS accuracy,
       n_right > max(support) OVER () AS beats_baseline,
       rank() OVER (ORDER BY n_right DESC, rule_name DESC) = 1 AS chosen
FROM counts
