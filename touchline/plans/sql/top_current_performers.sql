SELECT player, row_number() OVER (ORDER BY ga_p90 DESC, player)::INT AS list_no,
       team, playing_time_min, ga_p90, next_ga_p90
FROM ${player_season_pairs}
WHERE season = '2425' AND age IS NOT NULL
QUALIFY list_no <= 10
