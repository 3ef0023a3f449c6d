WITH names AS (
    SELECT flat_name, count(DISTINCT file_id) AS n_files,
           regexp_replace(flat_name, '^\s+|\s+$', '', 'g')
               .replace('%', '_pct').replace('+', '_plus_').translate(' -/', '___')
               .regexp_replace('^(\d)', '_\1') AS catalog_name
    FROM (SELECT file_id, unnest(flat_names) AS flat_name FROM ${player_headers})
    WHERE flat_name <> ''
    GROUP BY flat_name
)
SELECT flat_name, catalog_name,
       replace(replace(translate(flat_name, ' ', '_'), '+', '_plus_'), '-', '_minus_') AS model_input_name,
       n_files, count(*) OVER (PARTITION BY lower(catalog_name)) > 1 AS collides
FROM names
