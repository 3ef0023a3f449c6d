SELECT * FROM result_feed
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY sent_at DESC, message_id DESC) = 1
