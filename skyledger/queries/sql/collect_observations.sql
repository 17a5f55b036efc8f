SELECT * FROM observations
UNION ALL
SELECT * EXCLUDE (payload_id, seq)
FROM {{normalized_days}}
WHERE payload_id IN (
    SELECT min(payload_id)
    FROM {{checked_payloads}}
    JOIN {{pending_stations}} USING (city)
    WHERE verdict = 'usable'
    GROUP BY city
)
