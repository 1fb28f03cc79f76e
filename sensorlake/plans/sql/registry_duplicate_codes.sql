-- Codes listed two or more times, with their distinct non-NULL areas.
SELECT code, count(*) AS rows, count(DISTINCT area) AS areas
FROM sensor_registry GROUP BY code HAVING count(*) >= 2
