SELECT matches.*
FROM ${collect_matches} matches
JOIN season_files USING (file_id, league, season)
QUALIFY rank() OVER (PARTITION BY league, season ORDER BY fetched_at DESC, file_id DESC) = 1
