WITH csv_files AS (FROM season_files),
lines AS MATERIALIZED (FROM ${csv_lines}),
records AS (
    SELECT *, '^\d{1,9}$' AS digits, cells[list_position(header, 'Date')] AS day
    FROM lines
    JOIN (SELECT file_id, cells AS header FROM lines WHERE line_no = 1) USING (file_id)
    JOIN (SELECT file_id, league, season FROM season_files) USING (file_id)
    WHERE line_no > 1
)
SELECT file_id, line_no, league, season,
       CASE WHEN day ~ '\d\d?/\d\d?/\d{4}' THEN try_strptime(day, '%d/%m/%Y')
            WHEN day ~ '\d\d?/\d\d?/\d\d' THEN try_strptime(day[:-3] || '20' || day[-2:], '%d/%m/%Y')
            WHEN day ~ '\d{4}-\d\d-\d\d' THEN try_strptime(day, '%Y-%m-%d')
       END::DATE AS match_date,
       nullif(cells[list_position(header, 'HomeTeam')], '') AS home_team,
       nullif(cells[list_position(header, 'AwayTeam')], '') AS away_team,
       try_cast(regexp_extract(cells[list_position(header, 'FTHG')], digits) AS INT) AS fthg,
       try_cast(regexp_extract(cells[list_position(header, 'FTAG')], digits) AS INT) AS ftag,
       nullif(cells[list_position(header, 'FTR')], '') AS ftr,
       try_cast(regexp_extract(cells[list_position(header, 'HTHG')], digits) AS INT) AS hthg,
       try_cast(regexp_extract(cells[list_position(header, 'HTAG')], digits) AS INT) AS htag,
       nullif(cells[list_position(header, 'HTR')], '') AS htr,
       try_cast(regexp_extract(cells[list_position(header, 'HS')], digits) AS INT) AS home_shots,
       try_cast(regexp_extract(cells[list_position(header, 'AS')], digits) AS INT) AS away_shots,
       try_cast(regexp_extract(cells[list_position(header, 'HST')], digits) AS INT) AS hst,
       try_cast(regexp_extract(cells[list_position(header, 'AST')], digits) AS INT) AS ast,
       try_cast(regexp_extract(cells[list_position(header, 'HF')], digits) AS INT) AS hf,
       try_cast(regexp_extract(cells[list_position(header, 'AF')], digits) AS INT) AS af,
       try_cast(regexp_extract(cells[list_position(header, 'HC')], digits) AS INT) AS hc,
       try_cast(regexp_extract(cells[list_position(header, 'AC')], digits) AS INT) AS ac,
       try_cast(regexp_extract(cells[list_position(header, 'HY')], digits) AS INT) AS hy,
       try_cast(regexp_extract(cells[list_position(header, 'AY')], digits) AS INT) AS ay,
       try_cast(regexp_extract(cells[list_position(header, 'HR')], digits) AS INT) AS hr,
       try_cast(regexp_extract(cells[list_position(header, 'AR')], digits) AS INT) AS ar
FROM records
WHERE ftr IS NOT NULL
