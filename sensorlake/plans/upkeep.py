"""Upkeep of stored tables: merging small files, erasing a customer, retiring old versions."""

from __future__ import annotations

import datetime as dt
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.plans.jobs import (
    ARRIVAL,
    STORED_CLEANSED_SCHEMA,
    VALID_FROM,
    publish_sensor_averages,
    read_cleansed,
    read_registry,
)
from sensorlake.plans.reports import MONTH, refresh_reports
from sensorlake.schemas import EVENT_DATE
from sensorlake.settings import LakeSettings
from sensorlake.sources.lake import (
    clean_up,
    folder_sizes,
    latest_version,
    partition_value,
    read_folders,
    read_partitions,
    replace_partitions,
)

#: Size that data files are merged to.
FILE_BYTES = 128 << 20


def compact_closed_dates(spark: SparkSession, last_arrival: dt.date, settings: LakeSettings, file_bytes: int = FILE_BYTES) -> list[dt.date]:
    """Merge the files of event dates that no reading from ``last_arrival`` on can be on time for.

    Each such date gets as few files as hold its rows at about ``file_bytes`` each; dates that
    have no more than that are left alone, so a second run rewrites nothing.  All dates are
    replaced in one step.  Returns the dates that were rewritten.
    """
    path = settings.path(settings.cleansed_table)
    table, end = latest_version(spark, path), last_arrival - dt.timedelta(days=settings.max_lateness_days)
    sizes: dict[str, tuple[int, int]] = {}
    for folder, (files, size) in folder_sizes(spark, path, table.folders if table else ()).items():
        date = partition_value(folder, EVENT_DATE)
        if date < end.isoformat():
            known = sizes.get(date, (0, 0))
            sizes[date] = (known[0] + files, known[1] + size)
    wanted = {date: max(1, ceil(size / file_bytes)) for date, (_, size) in sizes.items()}
    crowded = sorted(date for date, (files, _) in sizes.items() if files > wanted[date])
    if not crowded:
        return []
    # Every file of a date is a task of its own, numbered from where the date's files begin.
    tasks, first = sum(wanted[d] for d in crowded), 0
    plan = []
    for date in crowded:
        plan.append((dt.date.fromisoformat(date), first, wanted[date]))
        first += wanted[date]
    rows = read_partitions(spark, path, table, EVENT_DATE, crowded, STORED_CLEANSED_SCHEMA, settings.table_format)
    dealt = rows.join(spark.createDataFrame(plan, f"{EVENT_DATE} date, first int, files int"), EVENT_DATE)
    task = F.expr("first + pmod(hash(device, timestamp), files)").cast("int")
    replace_partitions(dealt.repartitionById(tasks, task).select(*rows.columns), path, table, EVENT_DATE, crowded, settings.table_format)
    return [date for date, _, _ in plan]


def files_per_date(spark: SparkSession, settings: LakeSettings) -> DataFrame:
    """event_date, rows and files of the cleansed table."""
    path, table = settings.path(settings.cleansed_table), latest_version(spark, settings.path(settings.cleansed_table))
    files: dict[str, int] = {}
    for folder, (n, _) in folder_sizes(spark, path, table.folders if table else ()).items():
        date = partition_value(folder, EVENT_DATE)
        files[date] = files.get(date, 0) + n
    counted = spark.createDataFrame([(dt.date.fromisoformat(d), n) for d, n in files.items()], f"{EVENT_DATE} date, files bigint")
    rows = read_cleansed(spark, settings, with_event_date=True).groupBy(EVENT_DATE).agg(F.count(F.lit(1)).alias("rows"))
    return rows.join(counted, EVENT_DATE).select(EVENT_DATE, "rows", "files")


def largest_customer(registry: DataFrame) -> str | None:
    """The customer with most registry rows; of several, the first in code point order."""
    counts = registry.filter("customer IS NOT NULL").groupBy("customer").count()
    found = counts.orderBy(F.col("count").desc(), "customer").first()
    return found.customer if found else None


def _erase_rows(spark: SparkSession, path: str, partitioned_by: str, column: str, values: DataFrame, fmt: str) -> None:
    """Write anew the partitions that hold rows whose ``column`` is one of ``values``, without those rows."""
    table = latest_version(spark, path)
    if table is None:
        return
    gone, same = values.select(F.col(values.columns[0]).alias("_gone")), F.expr(f"{column} = _gone")
    held = read_folders(spark, path, table.folders, table.schema, fmt).join(gone, same, "left_semi")
    partitions = [r[0] for r in held.select(F.col(partitioned_by).cast("string")).distinct().collect()]
    if partitions:
        rows = read_partitions(spark, path, table, partitioned_by, partitions, table.schema, fmt)
        replace_partitions(rows.join(gone, same, "left_anti"), path, table, partitioned_by, partitions, fmt)


def erase_customer(spark: SparkSession, customer: str, settings: LakeSettings) -> list[str]:
    """Remove a customer's registry rows, and all readings of the devices that they list, from every table.

    Devices count by their exact code, even where another customer lists them too.  Both
    reports are written anew.  Earlier versions of the tables hold erased rows, so they are
    retired.  Their files are removed as far as this process wrote them; the paths of all
    others are returned, and the erasure is complete once those are removed as well.

    The registry comes last, so a run that stops part-way finds the devices again.
    """
    fmt, path = settings.table_format, settings.path
    named = spark.createDataFrame([(customer,)], "customer string")
    listed = read_registry(spark, settings).select("code", "customer")
    history = latest_version(spark, path(settings.registry_history_table))
    if history:
        earlier = read_folders(spark, path(settings.registry_history_table), history.folders, history.schema, fmt)
        listed = listed.unionByName(earlier.select("code", "customer"))
    devices = listed.join(named, "customer", "left_semi").filter("code IS NOT NULL").select("code").distinct()
    for table, partitioned_by in ((settings.raw_table, ARRIVAL), (settings.rejected_table, ARRIVAL), (settings.cleansed_table, EVENT_DATE)):
        _erase_rows(spark, path(table), partitioned_by, "device", devices, fmt)
    if latest_version(spark, path(settings.sums_table)):
        refresh_reports(spark, settings)  # leaves the devices with no readings, but still named
        _erase_rows(spark, path(settings.sums_table), MONTH, "device", devices, fmt)
    _erase_rows(spark, path(settings.registry_history_table), VALID_FROM, "customer", named, fmt)
    _erase_rows(spark, path(settings.registry_table), settings.registry_partition_column, "customer", named, fmt)
    if latest_version(spark, path(settings.sums_table)):
        refresh_reports(spark, settings)
    else:
        publish_sensor_averages(spark, settings)
    return clean_up_tables(spark, settings, keep=1)


def clean_up_tables(spark: SparkSession, settings: LakeSettings, keep: int = 2) -> list[str]:
    """Retire all but the latest ``keep`` versions of every table; returns the paths left to remove."""
    return [left for table in settings.tables for left in clean_up(spark, settings.path(table), keep)]
