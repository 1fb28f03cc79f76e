-- Mean measures per area over readings joined to the registry.
SELECT g.area, avg(r.CO2_level) AS mean_CO2_level, avg(r.humidity) AS mean_humidity,
       avg(r.temperature) AS mean_temperature
FROM sensor_readings r JOIN sensor_registry g ON r.device = g.code GROUP BY g.area
