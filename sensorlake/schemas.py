"""Column names and schemas of the telemetry tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The three measures every reading carries, in stored column order.
MEASURES = ("CO2_level", "humidity", "temperature")

# Text fields of a reading besides the measures.
READING_TEXT_FIELDS = ("device", "timestamp")

# Raw reading columns in the order the JSON landing reader gives them:
# fields sorted by name, then the arrival date from the folder name.
READING_COLUMNS = ("CO2_level", "device", "humidity", "temperature", "timestamp", "received")

# Fields parsed out of each landing line.
READING_JSON_DDL = "CO2_level BIGINT, device STRING, humidity BIGINT, temperature BIGINT, timestamp STRING"

RAW_READING_SCHEMA = T.StructType(
    [
        T.StructField("CO2_level", T.LongType()),
        T.StructField("device", T.StringType()),
        T.StructField("humidity", T.LongType()),
        T.StructField("temperature", T.LongType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("received", T.DateType()),
    ]
)

CLEANSED_READING_SCHEMA = T.StructType(
    [
        T.StructField("CO2_level", T.LongType()),
        T.StructField("device", T.StringType()),
        T.StructField("humidity", T.LongType()),
        T.StructField("temperature", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("received", T.DateType()),
    ]
)

# Device registry: every column is text, so codes such as 000102 keep their zeros.
REGISTRY_COLUMNS = ("code", "type", "area", "customer")
REGISTRY_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in REGISTRY_COLUMNS])

# Derived partition column of the cleansed table: the event's calendar date.
EVENT_DATE = "event_date"

REPORT_COLUMNS = ("mean_CO2_level", "mean_humidity", "mean_temperature")

# Values a gateway sends in place of a reading when a sensor fails.
SENTINELS = {"CO2_level": 0, "temperature": -999}
