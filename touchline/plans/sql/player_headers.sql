WITH csv_files AS (FROM player_files), lines AS MATERIALIZED (FROM ${csv_lines})
SELECT file_id,
       list_transform(
           list_zip(upper_line.cells, lower_line.cells),
           lambda pair: trim(concat_ws('_', nullif(pair[1], ''), nullif(pair[2], '')), '_')
       ) AS flat_names
FROM lines upper_line JOIN lines lower_line USING (file_id)
WHERE upper_line.line_no = 1 AND lower_line.line_no = 2
