-- levenshtein counts bytes here, so each pair is first respelled with one byte per code point.
WITH known AS (
    SELECT league, team AS suggestion, count(*) AS n_matches,
           regexp_extract_all(trim(lower(nfc_normalize(team)), ' '), '(?s).') AS name
    FROM ${team_log}
    GROUP BY league, team
),
unseen AS MATERIALIZED (
    SELECT league, team, n_fixtures, regexp_extract_all(trim(lower(nfc_normalize(team)), ' '), '(?s).') AS typed
    FROM ${unseen_fixture_teams}
),
measured AS (
    SELECT league, team, suggestion, n_matches,
           levenshtein(
               concat(array_to_string([chr(list_position(letters, letter)) FOR letter IN typed], '')),
               concat(array_to_string([chr(list_position(letters, letter)) FOR letter IN name], ''))
           )::INT AS distance
    FROM (SELECT *, list_sort(list_distinct(typed || name)) AS letters FROM unseen JOIN known USING (league))
)
SELECT league, team, n_fixtures, suggestion, distance, n_matches
FROM unseen LEFT JOIN (FROM measured WHERE distance <= 2) USING (league, team)
QUALIFY row_number() OVER (PARTITION BY league, team ORDER BY distance, n_matches DESC, suggestion) = 1
