WITH csv_files AS (FROM player_files),
records AS (
    SELECT *, '^\d{1,9}$' AS digits, '^\d+(\.\d+)?$' AS decimals,
           list_transform(flat_names, lambda name: replace(lower(name), ' ', '_')) AS header
    FROM ${csv_lines} JOIN ${player_headers} USING (file_id)
    WHERE line_no > 2 AND line <> ''
)
SELECT file_id, line_no,
       nullif(cells[list_position(header, 'league')], '') AS league,
       nullif(cells[list_position(header, 'season')], '') AS season,
       nullif(cells[list_position(header, 'team')], '') AS team,
       nullif(cells[list_position(header, 'player')], '') AS player,
       nullif(cells[list_position(header, 'pos')], '') AS pos,
       try_cast(regexp_extract(cells[list_position(header, 'age')], digits) AS INT) AS age,
       try_cast(regexp_extract(cells[list_position(header, 'born')], digits) AS INT) AS born,
       try_cast(regexp_extract(cells[list_position(header, 'playing_time_mp')], digits) AS INT) AS playing_time_mp,
       try_cast(regexp_extract(cells[list_position(header, 'playing_time_starts')], digits) AS INT) AS playing_time_starts,
       try_cast(regexp_extract(cells[list_position(header, 'playing_time_min')], digits) AS INT) AS playing_time_min,
       try_cast(regexp_extract(cells[list_position(header, 'playing_time_90s')], decimals) AS DOUBLE) AS playing_time_90s,
       try_cast(regexp_extract(cells[list_position(header, 'performance_gls')], digits) AS INT) AS performance_gls,
       try_cast(regexp_extract(cells[list_position(header, 'performance_ast')], digits) AS INT) AS performance_ast,
       try_cast(regexp_extract(cells[list_position(header, 'performance_pk')], digits) AS INT) AS performance_pk,
       try_cast(regexp_extract(cells[list_position(header, 'per_90_minutes_gls')], decimals) AS DOUBLE) AS per_90_minutes_gls
FROM records
