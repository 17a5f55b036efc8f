SELECT * RENAME (payload_id AS response_id)
FROM {{flatten_daily_payloads with landed_answers=response_payloads}}
