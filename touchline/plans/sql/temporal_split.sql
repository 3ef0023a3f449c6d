SELECT match_id, league, season, ftr, if(season = max(season) OVER (), 'test', 'train') AS split_name
FROM ${match_features}
