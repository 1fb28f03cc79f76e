-- Readings joined to every registry row whose code equals the device.
SELECT r.CO2_level, r.device, r.humidity, r.temperature, r.timestamp, r.received, g.type, g.area, g.customer
FROM sensor_readings r JOIN sensor_registry g ON r.device = g.code
