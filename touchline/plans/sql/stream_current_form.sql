WITH merged AS MATERIALIZED (SELECT * EXCLUDE (merge_action) FROM ${upsert_match_results})
FROM (WITH match_results AS (FROM merged) FROM ${current_form})
