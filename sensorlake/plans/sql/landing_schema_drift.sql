-- Per arrival date: lines with unexpected fields or wrongly typed reading fields.
WITH objects AS (
  SELECT received, line FROM reading_lines
  WHERE length(line) > 0 AND coalesce(json_valid(line) AND try(json_type(line)) = 'OBJECT', false)
),
fields AS (
  SELECT received, line, unnest(json_keys(line)) AS field FROM objects
),
typed AS (
  SELECT received, field, json_type(line, '$."' || replace(field, '"', '\"') || '"') AS jtype FROM fields
),
kinds AS (
  SELECT received, field,
    CASE WHEN field NOT IN ('device', 'timestamp', 'CO2_level', 'humidity', 'temperature') THEN 'unexpected_field'
         WHEN field IN ('CO2_level', 'humidity', 'temperature') AND jtype NOT IN ('BIGINT', 'UBIGINT', 'NULL') THEN 'wrong_type'
         WHEN field IN ('device', 'timestamp') AND jtype NOT IN ('VARCHAR', 'NULL') THEN 'wrong_type'
    END AS kind
  FROM typed
)
SELECT received, field, kind, count(*) AS lines FROM kinds WHERE kind IS NOT NULL GROUP BY 1, 2, 3
