SELECT season, player, count(*) AS n_stints,
       coalesce(sum(playing_time_min), 0)::BIGINT AS playing_time_min,
       coalesce(sum(playing_time_mp), 0)::BIGINT AS playing_time_mp,
       coalesce(sum(playing_time_starts), 0)::BIGINT AS playing_time_starts,
       coalesce(sum(performance_gls), 0)::BIGINT AS performance_gls,
       coalesce(sum(performance_ast), 0)::BIGINT AS performance_ast,
       coalesce(sum(performance_pk), 0)::BIGINT AS performance_pk,
       max(age) AS age,
       first(pos ORDER BY stint_id) FILTER (pos IS NOT NULL) AS pos,
       last(team ORDER BY stint_id) FILTER (team IS NOT NULL) AS team
FROM player_stints
WHERE player IS NOT NULL
GROUP BY season, player
