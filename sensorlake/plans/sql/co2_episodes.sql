-- Unbroken runs of readings above 1000 per device, by instant.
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
levels AS (
  SELECT device, instant, max(CO2_level) AS level FROM parsed
  WHERE instant IS NOT NULL AND received - CAST(instant AS DATE) <= 1 AND device IS NOT NULL AND CO2_level IS NOT NULL
  GROUP BY device, instant
),
numbered AS (
  SELECT *, sum(CASE WHEN level > 1000 THEN 0 ELSE 1 END) OVER (PARTITION BY device ORDER BY instant) AS episode FROM levels
)
SELECT device, min(instant) AS started, max(instant) AS ended, count(*) AS readings, max(level) AS peak
FROM numbered WHERE level > 1000 GROUP BY device, episode
