-- Each step plays one match per league and carries the league's ratings along as a list.
WITH RECURSIVE
played AS MATERIALIZED (FROM ${clean_matches}),
rosters AS (
    SELECT league, list_distinct(list(home_team) || list(away_team)) AS teams FROM played GROUP BY ALL
),
steps AS MATERIALIZED (
    SELECT league, match_no,
           list_position(teams, home_team) AS home, list_position(teams, away_team) AS away,
           (strpos('ADH', ftr) - 1) / 2 AS score
    FROM played JOIN rosters USING (league)
),
replay(league, match_no, home_elo, away_elo, expected_home, elo_change, ratings) AS (
    SELECT league, -1::BIGINT, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE,
           list_transform(teams, lambda team: 1500::DOUBLE)
    FROM rosters
    UNION ALL
    SELECT league, match_no, before_home, before_away, expected, moved,
           list_transform(ratings, lambda rating, slot:
               CASE slot WHEN home THEN rating + moved WHEN away THEN rating - moved ELSE rating END)
    FROM (
        SELECT steps.*, ratings, ratings[home] AS before_home, ratings[away] AS before_away,
               1 / (1 + pow(10, (before_away - before_home - 60) / 400)) AS expected,
               20 * (score - expected) AS moved
        FROM replay
        JOIN steps ON steps.league = replay.league AND steps.match_no = replay.match_no + 1
    )
)
SELECT match_id, league, match_date, home_team, away_team,
       home_elo, away_elo, home_elo - away_elo AS elo_diff, expected_home, elo_change
FROM played JOIN replay USING (league, match_no)
