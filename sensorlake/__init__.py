"""Sensor telemetry lake on Apache Spark.

Loads a CSV device registry and arrival-dated JSON Lines readings, archives
the raw readings, cleanses them (event-time parsing, a one-day lateness rule,
dedup per device and instant) and publishes mean CO2, humidity and temperature
per device area and per month.  Everything is a DataFrame function; I/O sits
in :mod:`sensorlake.sources` and the jobs in :mod:`sensorlake.plans`.
"""

__version__ = "0.1.0"
