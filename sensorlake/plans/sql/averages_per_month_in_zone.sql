-- Mean measures per event month in Europe/Rome over readings joined to the registry;
-- text without a zone is Rome wall-clock time.
WITH parsed AS (
  SELECT *,
    regexp_full_match(trim(timestamp), '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?') AS valid,
    length(trim(timestamp)) > 10 AND regexp_matches(trim(timestamp), '(Z|[+-]\d{2}:\d{2})$') AS zoned,
    TRY_CAST(regexp_replace(trim(timestamp), '(Z|[+-]\d{2}:\d{2})$', '') AS TIMESTAMP) AS wall,
    CASE WHEN regexp_matches(trim(timestamp), '[+-]\d{2}:\d{2}$')
         THEN (CASE WHEN substr(trim(timestamp), -6, 1) = '-' THEN -1 ELSE 1 END)
              * (to_hours(CAST(substr(trim(timestamp), -5, 2) AS BIGINT))
                 + to_minutes(CAST(substr(trim(timestamp), -2, 2) AS BIGINT)))
         ELSE to_seconds(0) END AS offset_
  FROM sensor_readings
),
local AS (
  SELECT *,
    CASE WHEN NOT valid OR wall IS NULL THEN NULL
         WHEN zoned THEN timezone('Europe/Rome', timezone('UTC', wall - offset_))
         ELSE wall END AS rome
  FROM parsed
)
SELECT strftime(l.rome, '%Y-%m') AS month, avg(l.CO2_level) AS mean_CO2_level,
       avg(l.humidity) AS mean_humidity, avg(l.temperature) AS mean_temperature
FROM local l JOIN sensor_registry g ON l.device = g.code GROUP BY 1
