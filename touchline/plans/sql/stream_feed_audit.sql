SELECT league, date_trunc('week', sent_on)::DATE AS week_start,
       count(*) AS n_deliveries,
       count(DISTINCT message_id) AS n_messages,
       count(DISTINCT message_id)
           FILTER (match_date IS NOT NULL AND ftr IN ('H', 'D', 'A') AND home_team <> away_team) AS n_valid,
       count(DISTINCT message_id) FILTER (sent_on - match_date > 7) AS n_late
FROM (SELECT *, make_timestamp(epoch_us(sent_at))::DATE AS sent_on FROM result_feed)
GROUP BY ALL
