SELECT *
FROM {{flatten_daily_payloads}}
WHERE temperature_2m_max IS NOT NULL
  AND temperature_2m_min IS NOT NULL
  AND temperature_2m_mean IS NOT NULL
