SELECT payload_id, city, daily
FROM payloads
