SELECT DISTINCT *, 'kept' AS merge_action
FROM match_results
WHERE match_id NOT IN (SELECT match_id FROM result_feed)
UNION ALL
SELECT * EXCLUDE (message_id, sent_at),
       CASE WHEN match_id IN (SELECT match_id FROM match_results) THEN 'updated' ELSE 'inserted' END
FROM ${latest_versions}
