-- Per arrival date: raw, unreadable, late, on-time rows and keys first seen that day.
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
flagged AS (
  SELECT *, instant IS NULL AS unreadable,
         instant IS NOT NULL AND received - CAST(instant AS DATE) <= 1 AS timely
  FROM parsed
),
per_day AS (
  SELECT received, count(*) AS raw_rows, count(*) FILTER (WHERE unreadable) AS unreadable,
         count(*) FILTER (WHERE NOT unreadable AND NOT timely) AS late,
         count(*) FILTER (WHERE timely) AS on_time
  FROM flagged GROUP BY received
),
first_seen AS (
  SELECT first_day, count(*) AS new_keys FROM (
    SELECT min(received) AS first_day FROM flagged WHERE timely GROUP BY device, instant
  ) GROUP BY first_day
)
SELECT p.received, p.raw_rows, p.unreadable, p.late, p.on_time, coalesce(f.new_keys, 0) AS new_keys
FROM per_day p LEFT JOIN first_seen f ON p.received = f.first_day
