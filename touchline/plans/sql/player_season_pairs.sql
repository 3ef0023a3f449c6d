WITH regulars AS (FROM ${player_season_features})
SELECT earlier.season, earlier.player, next_season, earlier.* EXCLUDE (season, player),
       later.ga_p90 AS next_ga_p90
FROM regulars earlier
JOIN ${next_seasons} USING (season)
JOIN regulars later ON later.player = earlier.player AND later.season = next_season
