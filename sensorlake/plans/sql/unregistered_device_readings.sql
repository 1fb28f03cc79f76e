-- Cleansed keys per device that matches no registry code.
WITH parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(timestamp), '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?')
    THEN TRY_CAST(regexp_replace(trim(timestamp), '(Z|[+-]\d{2}:\d{2})$', '') AS TIMESTAMP)
         - CASE WHEN regexp_matches(trim(timestamp), '[+-]\d{2}:\d{2}$')
                THEN (CASE WHEN substr(trim(timestamp), -6, 1) = '-' THEN -1 ELSE 1 END)
                     * (to_hours(CAST(substr(trim(timestamp), -5, 2) AS BIGINT))
                        + to_minutes(CAST(substr(trim(timestamp), -2, 2) AS BIGINT)))
                ELSE to_seconds(0) END
    END AS instant
  FROM sensor_readings
),
keys AS (
  SELECT DISTINCT device, instant FROM parsed
  WHERE instant IS NOT NULL AND received - CAST(instant AS DATE) <= 1
)
SELECT device, count(*) AS readings, min(instant) AS first_instant, max(instant) AS last_instant
FROM keys k WHERE NOT EXISTS (SELECT 1 FROM sensor_registry g WHERE g.code = k.device)
GROUP BY device
