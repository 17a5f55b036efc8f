SELECT payload_id, city, verdict, coalesce(len(daily.time), 0)::INT AS day_count,
       CASE WHEN verdict = 'usable' THEN coalesce(found, 0)::INT END AS complete_days
FROM {{checked_payloads}}
LEFT JOIN (SELECT payload_id, count(*) AS found FROM {{complete_days}} GROUP BY ALL)
    USING (payload_id)
