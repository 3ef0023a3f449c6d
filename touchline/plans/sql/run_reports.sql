SELECT report_no, report_name, 'ok' AS status, n_rows, NULL::VARCHAR AS error_text
FROM (
    SELECT 1, 'home_advantage_by_season', count(*) FROM ${home_advantage_by_season}
    UNION ALL
    SELECT 2, 'all_time_table', count(*) FROM ${all_time_table}
    UNION ALL
    SELECT 3, 'ratings_vs_points', count(*) FROM ${ratings_vs_points}
    UNION ALL
    SELECT 4, 'top_goalscorers', count(*) FROM ${top_goalscorers}
    UNION ALL
    SELECT 5, 'best_home_attacks', count(*) FROM ${best_home_attacks}
) AS reports(report_no, report_name, n_rows)
