"""Queries over a snapshot folder of the landing data exported as Parquet.

A snapshot folder holds ``sensor_readings.parquet`` (readings as the JSON
reader gives them, timestamp as text), ``sensor_registry.parquet`` (the
registry CSV, all text) and ``reading_lines.parquet`` (landing lines with
their file and line number).  Each function takes the session and the folder
and returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import averages, cleanse, episodes, landing, registry

READINGS = "sensor_readings"
REGISTRY = "sensor_registry"
LINES = "reading_lines"

# Zone of averages_per_month_in_zone unless another is given.
DEFAULT_LOCAL_ZONE = "Europe/Rome"


def read_snapshot_table(spark: SparkSession, snapshot_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{snapshot_dir.rstrip('/')}/{name}.parquet")


def _readings(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    return read_snapshot_table(spark, snapshot_dir, READINGS)


def _registry(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    return read_snapshot_table(spark, snapshot_dir, REGISTRY)


def _lines(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    return read_snapshot_table(spark, snapshot_dir, LINES)


# ---------------------------------------------------------------- per reading

def parse_reading_time(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Every reading with its timestamp text replaced by the instant it spells."""
    return cleanse.parse_reading_time(_readings(spark, snapshot_dir))


def arrival_lag_days(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Every reading's signed lag in calendar days from event to arrival."""
    return cleanse.arrival_lag_days(_readings(spark, snapshot_dir))


def reading_month_label(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Every reading labelled with its event's 'yyyy-MM' month in UTC."""
    return cleanse.reading_month_label(_readings(spark, snapshot_dir))


def month_and_measures(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Every reading narrowed to its event's month in UTC and its measures."""
    return cleanse.month_and_measures(_readings(spark, snapshot_dir))


def drop_late_readings(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """On-time readings, unchanged, repeats kept."""
    return cleanse.drop_late_readings(_readings(spark, snapshot_dir))


def enrich_readings_with_registry(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Readings with the type, area and customer of every matching registry row."""
    return averages.enrich_readings(_readings(spark, snapshot_dir), _registry(spark, snapshot_dir))


# ---------------------------------------------------------------- cleansing

def dedup_readings(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """One reading per device and parsed instant, late ones included."""
    return cleanse.dedup_readings(_readings(spark, snapshot_dir))


def cleanse_readings(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """One on-time reading per device and parsed instant."""
    return cleanse.cleanse_readings(_readings(spark, snapshot_dir))


def rejected_readings(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Readings cleansing removes, with reason unreadable_time, late or duplicate."""
    return cleanse.rejected_readings(_readings(spark, snapshot_dir))


def conflicting_duplicates(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Keys whose on-time copies disagree in a measure."""
    return cleanse.conflicting_duplicates(_readings(spark, snapshot_dir))


def ingest_quality_by_arrival_day(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Per arrival date: raw, unreadable, late, on-time and newly seen readings."""
    return cleanse.ingest_quality_by_arrival_day(_readings(spark, snapshot_dir))


def lateness_histogram(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Readings counted per signed arrival lag in days."""
    return cleanse.lateness_histogram(_readings(spark, snapshot_dir))


# ---------------------------------------------------------------- reports

def averages_per_area(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Mean CO2, humidity and temperature per area of all readings of listed devices."""
    return averages.averages_per_area(_readings(spark, snapshot_dir), _registry(spark, snapshot_dir))


def averages_per_month(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Mean CO2, humidity and temperature per UTC month of all readings of listed devices."""
    return averages.averages_per_month(_readings(spark, snapshot_dir), _registry(spark, snapshot_dir))


def averages_per_area_month(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Mean CO2, humidity and temperature per (area, UTC month)."""
    return averages.averages_per_area_month(_readings(spark, snapshot_dir), _registry(spark, snapshot_dir))


def averages_per_month_in_zone(spark: SparkSession, snapshot_dir: str, zone: str = DEFAULT_LOCAL_ZONE) -> DataFrame:
    """Monthly means with months (and zone-less times) taken in ``zone``."""
    return averages.averages_per_month(_readings(spark, snapshot_dir), _registry(spark, snapshot_dir), zone)


def sensor_averages(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Both reports, per area and per UTC month, as (grain, bucket, means)."""
    return averages.sensor_averages(_readings(spark, snapshot_dir), _registry(spark, snapshot_dir))


def averages_per_type(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Mean CO2, humidity and temperature per sensor type over cleansed readings."""
    cleansed = cleanse.cleanse_readings(_readings(spark, snapshot_dir))
    return averages.averages_per_registry_column(cleansed, _registry(spark, snapshot_dir), "type")


# ---------------------------------------------------------------- audits

def registry_duplicate_codes(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Codes listed more than once in the registry."""
    return registry.registry_duplicate_codes(_registry(spark, snapshot_dir))


def unregistered_device_readings(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Devices of cleansed readings that match no registry code."""
    cleansed = cleanse.cleanse_readings(_readings(spark, snapshot_dir))
    return registry.unregistered_device_readings(cleansed, _registry(spark, snapshot_dir))


def sentinel_readings(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Per device, cleansed readings holding a sentinel value instead of a measure."""
    return registry.sentinel_readings(cleanse.cleanse_readings(_readings(spark, snapshot_dir)))


def device_gap_days(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Per registered device, event dates between its first and last reading with no reading."""
    cleansed = cleanse.cleanse_readings(_readings(spark, snapshot_dir))
    return registry.device_gap_days(cleansed, _registry(spark, snapshot_dir))


def landing_schema_drift(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Per arrival date, unexpected fields and wrongly typed values in landing lines."""
    return landing.landing_schema_drift(_lines(spark, snapshot_dir))


def malformed_landing_lines(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Landing lines that are not one complete JSON object."""
    return landing.malformed_lines(_lines(spark, snapshot_dir))


def co2_episodes(spark: SparkSession, snapshot_dir: str, limit: int = 1000) -> DataFrame:
    """When each device reported CO2 above ``limit`` without a break, with its peak."""
    return episodes.co2_episodes(_readings(spark, snapshot_dir), limit)
