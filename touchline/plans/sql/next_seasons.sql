SELECT season,
       printf('%02d%02d', (try_cast(season[:2] AS INT) + 1) % 100, (try_cast(season[3:] AS INT) + 1) % 100)
           AS next_season
FROM (SELECT DISTINCT season FROM player_stints)
WHERE regexp_full_match(season, '[0-9]{4}')
