WITH distinct_lines AS (SELECT min(line_no) AS first_line, * EXCLUDE (line_no) FROM ${refresh_seasons} GROUP BY ALL),
match_results AS (
    SELECT {'file_id': file_id, 'line_no': first_line} AS match_id, * EXCLUDE (file_id, first_line)
    FROM distinct_lines
)
SELECT match_id.file_id, match_id.line_no, * EXCLUDE (match_id) FROM ${match_features}
