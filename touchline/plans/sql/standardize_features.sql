WITH labelled AS (
    SELECT *, if(season = max(season) OVER (), 'test', 'train') AS split_name FROM ${match_features}
)
SELECT match_id, league, split_name,
       (COLUMNS('elo|_form_') - avg(COLUMNS('elo|_form_')) FILTER (split_name = 'train') OVER ())
           / coalesce(nullif(stddev_pop(COLUMNS('elo|_form_')) FILTER (split_name = 'train') OVER (), 0), 1),
       ftr
FROM labelled
QUALIFY bool_or(split_name = 'train') OVER ()
