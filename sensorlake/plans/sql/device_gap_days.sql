-- Per registered device, runs of UTC event dates between two cleansed readings with no reading.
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
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY device, instant
      ORDER BY received, CO2_level NULLS FIRST, humidity NULLS FIRST, temperature NULLS FIRST) AS rn
  FROM parsed WHERE instant IS NOT NULL AND received - CAST(instant AS DATE) <= 1
),
cleansed AS (SELECT device, instant FROM ranked WHERE rn = 1),
days AS (
  SELECT DISTINCT device, CAST(instant AS DATE) AS day FROM cleansed
  WHERE device IN (SELECT code FROM sensor_registry)
),
following AS (SELECT device, day, lead(day) OVER (PARTITION BY device ORDER BY day) AS next_day FROM days)
SELECT device, CAST(day + INTERVAL 1 DAY AS DATE) AS first_missing, CAST(next_day - INTERVAL 1 DAY AS DATE) AS last_missing
FROM following WHERE next_day - day > 1
