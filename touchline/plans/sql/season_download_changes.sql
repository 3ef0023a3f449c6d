WITH counted AS MATERIALIZED (
    SELECT file_id, line_no, match_date, home_team, away_team, ftr,
           list_value(UNPACK(CAST(
               COLUMNS(* EXCLUDE (file_id, line_no, league, season, match_date, home_team, away_team)) AS VARCHAR
           ))) AS cells
    FROM ${collect_matches}
    QUALIFY row_number() OVER (PARTITION BY file_id, match_date, home_team, away_team ORDER BY line_no DESC) = 1
),
steps AS (
    SELECT file_id, league, season,
           lag(file_id) OVER (PARTITION BY league, season ORDER BY fetched_at, file_id) AS previous_file_id
    FROM season_files SEMI JOIN counted USING (file_id)
),
earlier AS (
    SELECT steps.file_id, counted.* EXCLUDE (file_id) FROM steps JOIN counted ON counted.file_id = previous_file_id
),
changes AS (
    SELECT coalesce(n.file_id, o.file_id) AS file_id,
           CASE WHEN o.line_no IS NULL THEN 'added' WHEN n.line_no IS NULL THEN 'withdrawn' ELSE 'corrected' END
               AS change_type,
           coalesce(n.line_no, o.line_no) AS line_no, coalesce(n.match_date, o.match_date) AS match_date,
           coalesce(n.home_team, o.home_team) AS home_team, coalesce(n.away_team, o.away_team) AS away_team,
           o.cells AS old_cells, n.cells AS new_cells, o.ftr AS old_ftr, n.ftr AS new_ftr
    FROM counted n FULL JOIN earlier o
        ON n.file_id = o.file_id AND n.match_date IS NOT DISTINCT FROM o.match_date
        AND n.home_team IS NOT DISTINCT FROM o.home_team AND n.away_team IS NOT DISTINCT FROM o.away_team
    WHERE o.cells IS DISTINCT FROM n.cells
)
SELECT file_id, change_type, line_no, previous_file_id, league, season, match_date, home_team, away_team,
       CASE change_type WHEN 'corrected' THEN array_to_string(list_filter(
           split('fthg ftag ftr hthg htag htr home_shots away_shots hst ast hf af hc ac hy ay hr ar', ' '),
           lambda name, i: old_cells[i] IS DISTINCT FROM new_cells[i]
       ), ',') END AS changed_columns,
       old_ftr, new_ftr
FROM changes JOIN steps USING (file_id)
