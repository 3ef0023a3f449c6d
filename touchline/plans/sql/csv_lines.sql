-- Reads a relation named csv_files, with a file_id and a body.
SELECT file_id, line_no::INT AS line_no, line,
       list_transform(
           regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
           lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
       ) AS cells
FROM (
    SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (
        SELECT file_id,
               regexp_split_to_array(regexp_replace(body, '^\x{FEFF}|\r?\n$', '', 'g'), '\r?\n') AS lines
        FROM csv_files
    )
)
