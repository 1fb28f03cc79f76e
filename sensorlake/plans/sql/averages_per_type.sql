-- Mean measures per sensor type over cleansed readings joined to the registry.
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
cleansed AS (
  SELECT CO2_level, device, humidity, temperature, instant AS timestamp, received FROM (
    SELECT *, row_number() OVER (PARTITION BY device, instant
        ORDER BY received, CO2_level NULLS FIRST, humidity NULLS FIRST, temperature NULLS FIRST) AS rn
    FROM parsed WHERE instant IS NOT NULL AND received - CAST(instant AS DATE) <= 1
  ) WHERE rn = 1
)
SELECT g.type, avg(c.CO2_level) AS mean_CO2_level, avg(c.humidity) AS mean_humidity,
       avg(c.temperature) AS mean_temperature
FROM cleansed c JOIN sensor_registry g ON c.device = g.code GROUP BY g.type
