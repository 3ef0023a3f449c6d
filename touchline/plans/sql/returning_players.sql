WITH leagues AS (SELECT season, player, arg_max(league, stint_id) AS league FROM player_stints GROUP BY ALL)
SELECT regular.season, league, count(*) AS n_players,
       count(*) FILTER (later.playing_time_min >= 450) AS n_returning,
       count(*) FILTER (later.playing_time_min < 450) AS n_short,
       count(*) FILTER (later.player IS NULL) AS n_absent
FROM ${player_season_features} regular
JOIN leagues USING (season, player)
JOIN ${next_seasons} USING (season)
LEFT JOIN ${player_season_totals} later ON later.player = regular.player AND later.season = next_season
WHERE next_season IN (SELECT season FROM player_stints)
GROUP BY ALL
