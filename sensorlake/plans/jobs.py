"""The batch jobs, from landing files to published reports.

``load_device_registry``  registry CSV -> registry table, partitioned by area
``ingest_readings``       landing JSON -> raw archive (by arrival date)
                          -> cleansed table (by event date) and a quarantine of
                          rejected readings
``publish_sensor_averages``  registry + cleansed tables -> per-area and
                          per-month report tables
``telemetry_end_to_end``  the three in order

Every job replaces its outputs, so a rerun after a failure leaves the same
tables as one clean run.  Cleansing reads the columnar raw archive just
written instead of parsing the JSON again, and both reports come from one
pass over the cleansed table.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.operators.averages import both_reports, monthly_weighted, reports_from_weighted
from sensorlake.operators.cleanse import (
    classify_readings,
    cleanse_readings,
    event_date,
    judged_copies,
    kept_copies,
    rejected_copies,
)
from sensorlake.operators.landing import malformed_lines
from sensorlake.schemas import (
    CLEANSED_READING_SCHEMA,
    EVENT_DATE,
    READING_COLUMNS,
    REGISTRY_COLUMNS,
)
from sensorlake.settings import LakeSettings
from sensorlake.sources.landing import read_landing_lines, read_landing_readings, read_registry_csv
from sensorlake.sources.lake import (
    latest_version,
    materialize,
    overwrite_keeping_schema,
    overwrite_table,
    read_table,
    remove_made,
    replace_partitions,
)

ARRIVAL = "received"
VALID_FROM = "valid_from"
STORED_CLEANSED_SCHEMA = T.StructType(CLEANSED_READING_SCHEMA.fields + [T.StructField(EVENT_DATE, T.DateType())])


# ---------------------------------------------------------------- table reads

def read_registry(spark: SparkSession, settings: LakeSettings, all_columns: bool = False,
                  version: int | None = None) -> DataFrame:
    """The stored registry: its four text columns, with ``all_columns`` those that its file had besides."""
    df = read_table(spark, settings.path(settings.registry_table), settings.table_format, version=version)
    return df.select(*REGISTRY_COLUMNS, *[f"`{c}`" for c in df.columns if c not in REGISTRY_COLUMNS and all_columns])


def read_registry_history(spark: SparkSession, settings: LakeSettings) -> DataFrame:
    """Every kept version of the registry, with the instant ``valid_from`` which it holds, as ISO text."""
    return read_table(spark, settings.path(settings.registry_history_table), settings.table_format)


def read_raw_archive(spark: SparkSession, settings: LakeSettings, version: int | None = None) -> DataFrame:
    """The stored raw readings, timestamp still text."""
    return read_table(spark, settings.path(settings.raw_table), settings.table_format, version=version).select(*READING_COLUMNS)


def read_cleansed(spark: SparkSession, settings: LakeSettings, with_event_date: bool = False,
                  version: int | None = None) -> DataFrame:
    """The stored cleansed readings; ``event_date`` is the partition column."""
    df = read_table(spark, settings.path(settings.cleansed_table), settings.table_format, version=version)
    return df.select(*READING_COLUMNS, *([EVENT_DATE] if with_event_date else []))


def read_reports(spark: SparkSession, settings: LakeSettings) -> DataFrame:
    """Both stored reports as (grain, bucket, mean_* x3)."""
    area = read_table(spark, settings.path(settings.area_report_table), settings.table_format)
    month = read_table(spark, settings.path(settings.month_report_table), settings.table_format)
    return both_reports(area, month)


# ---------------------------------------------------------------- writes

def write_registry(registry: DataFrame, settings: LakeSettings) -> None:
    """Replace the registry table's rows, schema and partition folders."""
    overwrite_table(registry, settings.path(settings.registry_table), settings.table_format,
                    [settings.registry_partition_column])


def keep_registry_version(registry: DataFrame, valid_from: dt.datetime, settings: LakeSettings) -> None:
    """Add the registry to its history as the one that holds from an instant on.

    A version with the same start is replaced; all others stay as they are.  A time without
    a zone is UTC.
    """
    instant = valid_from.replace(tzinfo=valid_from.tzinfo or dt.timezone.utc).astimezone(dt.timezone.utc)
    start = instant.strftime("%Y-%m-%dT%H:%M:%S.%fZ").rjust(27, "0")
    dated = registry.select(*REGISTRY_COLUMNS, F.lit(start).alias(VALID_FROM))
    path = settings.path(settings.registry_history_table)
    replace_partitions(dated, path, latest_version(registry.sparkSession, path), VALID_FROM, [start], settings.table_format)


def write_raw_archive(raw: DataFrame, settings: LakeSettings) -> None:
    """Replace the raw archive, refusing rows whose schema differs from the stored one.

    Extra columns are kept, not dropped, so that a reader change that adds or
    retypes a field is caught here instead of silently changing the archive.
    """
    extra = [c for c in raw.columns if c not in READING_COLUMNS]
    overwrite_keeping_schema(raw.select(*READING_COLUMNS, *extra), settings.path(settings.raw_table),
                             settings.table_format, [ARRIVAL])


def with_event_date(cleansed: DataFrame, settings: LakeSettings) -> DataFrame:
    return cleansed.withColumn(EVENT_DATE, event_date("timestamp", settings.zone))


def write_cleansed(cleansed: DataFrame, settings: LakeSettings) -> None:
    """Replace the cleansed table, partitioned by the event's calendar date.

    A rebalance on the partition column gathers each date's rows into a few
    right-sized tasks (a large date is split by adaptive execution), so the
    table gets about one file per date and task instead of one per date and
    shuffle partition.
    """
    dated = with_event_date(cleansed.select(*READING_COLUMNS), settings).hint("rebalance", EVENT_DATE)
    overwrite_table(dated, settings.path(settings.cleansed_table), settings.table_format, [EVENT_DATE])


# ---------------------------------------------------------------- jobs

def load_device_registry(spark: SparkSession, registry_csv_path: str, settings: LakeSettings,
                         valid_from: dt.datetime | None = None) -> DataFrame:
    """Load the registry CSV into the registry table partitioned by area.

    Codes stay text; repeated codes are kept as they are, and so are columns beyond the
    four that the reports use.  Rows, schema and partitions of any earlier registry are
    replaced.  An empty area is stored as NULL, since a folder name cannot hold an empty
    value.  With ``valid_from`` the registry also joins the history of
    :func:`keep_registry_version`.
    """
    write_registry(read_registry_csv(spark, registry_csv_path, all_columns=True), settings)
    stored = read_registry(spark, settings)
    if valid_from is not None:
        keep_registry_version(stored, valid_from, settings)
    return stored


def archive_landing_readings(spark: SparkSession, data_path: str, settings: LakeSettings) -> DataFrame:
    """Archive every landing reading raw - late, repeated and malformed ones included.

    Each arrival date's rows are gathered first, so the archive gets a few large files a
    date, however many small files have landed.
    """
    write_raw_archive(read_landing_readings(spark, data_path).hint("rebalance", ARRIVAL), settings)
    return read_raw_archive(spark, settings)


def cleanse_archive(spark: SparkSession, settings: LakeSettings, quarantine: bool = True) -> DataFrame:
    """Rebuild the cleansed table (and the quarantine) from the raw archive alone.

    With the quarantine, readings are parsed and compared once: every distinct one is written
    under the checkpoint folder with the number of its copies and whether one is kept. Both
    the cleansed table and the quarantine are made from there.
    """
    archived = read_raw_archive(spark, settings)
    if not quarantine:
        write_cleansed(cleanse_readings(archived, settings.max_lateness_days, settings.zone), settings)
        return read_cleansed(spark, settings)
    classified = classify_readings(archived, settings.max_lateness_days, settings.zone)
    judged, folder = materialize(judged_copies(classified), settings.table_format)
    try:
        write_cleansed(kept_copies(judged), settings)
        write_rejected(rejected_copies(judged), settings)
    finally:
        remove_made(spark, folder)
    return read_cleansed(spark, settings)


def write_rejected(rejected: DataFrame, settings: LakeSettings, days: list[dt.date] | None = None,
                   marks: dict[str, str] | None = None) -> None:
    """Replace the quarantine, or its rows of some arrival dates; it is partitioned by those."""
    path, rows = settings.path(settings.rejected_table), rejected.hint("rebalance", ARRIVAL)
    if days is None:
        overwrite_table(rows, path, settings.table_format, [ARRIVAL])
    else:
        before = latest_version(rejected.sparkSession, path)
        replace_partitions(rows, path, before, ARRIVAL, [d.isoformat() for d in days], settings.table_format, marks)


def ingest_readings(spark: SparkSession, data_path: str, settings: LakeSettings,
                    quarantine: bool = True) -> DataFrame:
    """Landing JSON -> raw archive -> cleansed table; returns the cleansed table.

    Both tables are replaced on every run.  Cleansing reads the columnar
    archive, not the JSON files again.
    """
    archive_landing_readings(spark, data_path, settings)
    return cleanse_archive(spark, settings, quarantine)


def read_rejected(spark: SparkSession, settings: LakeSettings) -> DataFrame:
    """The quarantine of readings cleansing removed, with their reason."""
    return read_table(spark, settings.path(settings.rejected_table), settings.table_format)


def rejected_reason_counts(spark: SparkSession, settings: LakeSettings) -> DataFrame:
    """Quarantined readings per arrival date and reason."""
    return read_rejected(spark, settings).groupBy(ARRIVAL, "reason").agg(F.count(F.lit(1)).alias("readings"))


def quarantine_malformed_lines(spark: SparkSession, data_path: str, settings: LakeSettings) -> DataFrame:
    """Write landing lines that are not one complete JSON object to a quarantine table."""
    bad = malformed_lines(read_landing_lines(spark, data_path))
    overwrite_table(bad, settings.path(settings.malformed_table), settings.table_format)
    return read_table(spark, settings.path(settings.malformed_table), settings.table_format)


def publish_sensor_averages(spark: SparkSession, settings: LakeSettings) -> DataFrame:
    """Registry + cleansed tables -> the per-area and per-month report tables.

    The per-(area, month) partial sums are computed once and kept while both
    report tables are written; they have one row per registered device and
    month, whatever the number of readings.
    """
    weighted = monthly_weighted(read_cleansed(spark, settings), read_registry(spark, settings), settings.zone)
    weighted = weighted.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        area, month = reports_from_weighted(weighted)
        overwrite_table(area, settings.path(settings.area_report_table), settings.table_format)
        overwrite_table(month, settings.path(settings.month_report_table), settings.table_format)
    finally:
        weighted.unpersist()
    return read_reports(spark, settings)


def telemetry_end_to_end(spark: SparkSession, registry_csv_path: str, data_path: str,
                         settings: LakeSettings) -> DataFrame:
    """Registry load, readings ingest, then the reports; returns both reports.

    The reports start only after both loads have succeeded: any failure
    raises before them.
    """
    load_device_registry(spark, registry_csv_path, settings)
    ingest_readings(spark, data_path, settings)
    return publish_sensor_averages(spark, settings)
