WITH csv_files AS (FROM season_files),
layouts AS (
    SELECT file_id, first(cells ORDER BY line_no) AS header,
           count(*) FILTER (line_no > 1 AND line <> '') AS n_records,
           string_split('Date HomeTeam AwayTeam FTHG FTAG FTR HTHG HTAG HTR HS AS HST AST HF AF HC AC HY AY HR AR', ' ')
               AS known
    FROM ${csv_lines}
    GROUP BY file_id
),
yields AS (SELECT file_id, count(*) AS n_rows, count(match_date) AS n_dated FROM ${collect_matches} GROUP BY ALL),
loaded AS (
    SELECT file_id,
           coalesce(n_rows, 0) AS n_matches,
           coalesce(n_rows - n_dated, 0) AS n_bad_dates,
           n_records - n_matches AS n_without_result,
           coalesce(array_to_string(list_filter(known, lambda name: name NOT IN header), ','), '')
               AS missing_columns,
           list_unique(list_filter(header, lambda name: name <> '' AND name NOT IN known))::INT
               AS n_extra_columns
    FROM layouts LEFT JOIN yields USING (file_id)
    WHERE 'FTR' IN header
)
SELECT f.file_id, league, season,
       CASE WHEN coalesce(body, '') = '' THEN 'no_body'
            WHEN loaded.file_id IS NULL THEN 'no_result_column'
            ELSE 'loaded' END AS status,
       loaded.* EXCLUDE (file_id)
FROM season_files f LEFT JOIN loaded ON loaded.file_id = f.file_id
