SELECT season, player, team, pos,
       (performance_gls + performance_ast) * 90 / playing_time_min AS ga_p90,
       performance_gls * 90 / playing_time_min AS g_p90,
       performance_ast * 90 / playing_time_min AS a_p90,
       (performance_gls - performance_pk) * 90 / playing_time_min AS npg_p90,
       playing_time_min,
       playing_time_starts / greatest(playing_time_mp, 1) AS start_ratio,
       age,
       if(pos LIKE 'FW%', 1, 0) AS is_fw,
       if(pos LIKE 'MF%', 1, 0) AS is_mf,
       if(pos LIKE 'DF%', 1, 0) AS is_df
FROM ${player_season_totals}
WHERE playing_time_min >= 450
