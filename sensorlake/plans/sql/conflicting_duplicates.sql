-- On-time keys whose copies hold two or more distinct measure triples.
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
timely AS (SELECT * FROM parsed WHERE instant IS NOT NULL AND received - CAST(instant AS DATE) <= 1)
SELECT device, instant AS timestamp, count(*) AS copies,
       count(DISTINCT struct_pack(a := CO2_level, b := humidity, c := temperature)) AS variants
FROM timely GROUP BY device, instant
HAVING count(DISTINCT struct_pack(a := CO2_level, b := humidity, c := temperature)) >= 2
