SELECT side.*,
       if(venue = 'home', home_elo, away_elo) AS elo_before,
       elo_before + if(venue = 'home', elo_change, -elo_change) AS elo_after
FROM ${team_log} side
JOIN ${elo_prematch} USING (match_id)
