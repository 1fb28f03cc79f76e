"""Versions of stored tables and their upkeep. All readings, devices and customers are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sensorlake.operators.averages import averages_over_registry_history
from sensorlake.operators.cleanse import cleanse_readings, rejected_readings
from sensorlake.operators.episodes import co2_episodes
from sensorlake.plans import jobs, upkeep
from sensorlake.settings import LakeSettings
from sensorlake.sources import lake

RAW = "CO2_level bigint, device string, humidity bigint, temperature bigint, timestamp string, received date"
REGISTRY = "code string, type string, area string, customer string"
DEVICES = [("a", "t", "north", "Acme"), ("b", "t", "south", "Beta"), ("b", "t", "east", "Beta"), ("c", "t", None, "Acme"), ("c", "t", "east", "Beta")]


def made_readings(days=6, each=40):
    """Readings of four devices over some days, with repeats, late ones and unreadable times."""
    rows = []
    for day in range(days):
        received = dt.date(2024, 3, 1) + dt.timedelta(day)
        for i in range(each):
            event = dt.datetime(2024, 3, 1) + dt.timedelta(days=day - (i % 7 == 0) - 3 * (i % 11 == 0), hours=i % 5)
            text = "n/a" if i % 13 == 0 else event.strftime("%Y-%m-%dT%H:%M:%SZ")
            rows.append((900 + 10 * (i % 20), "abcd"[i % 4] if i % 9 else None, 40 + i % 3, None if i % 8 == 0 else 20, text, received))
            rows += rows[-1:] * (i % 6 == 0)
    return rows


@pytest.fixture()
def settings(workdir):
    return LakeSettings(lake_path=f"{workdir}/lake")


def rows_of(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def test_a_failed_overwrite_leaves_the_table_as_it_was(spark, settings):
    path = settings.path("numbers")
    lake.overwrite_table(spark.range(5), path)
    opened = lake.read_table(spark, path)
    failing = spark.range(0, 1000, numPartitions=20).select(F.when(F.col("id") == 999, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stop"):
        lake.overwrite_table(failing, path)
    assert lake.read_table(spark, path).count() == 5
    assert len([n for n in os.listdir(path) if n.startswith("_write=")]) == 1
    lake.overwrite_table(spark.range(7).withColumn("more", F.lit("x")), path)
    assert opened.count() == 5 and lake.read_table(spark, path).columns == ["id", "more"]


def test_versions(spark, settings):
    path = settings.path("numbers")
    for n in (1, 2, 3, 4):
        lake.overwrite_table(spark.range(n), path)
    stale = lake.version_at(spark, path, 3)
    assert [lake.read_table(spark, path, version=n).count() for n in (1, 2, 3, 4, None)] == [1, 2, 3, 4, 4]
    with pytest.raises(lake.ConcurrentWriteError):
        lake.write_version(spark.range(9), path, stale)
    lake.clean_up(spark, path)
    assert [lake.read_table(spark, path, version=n).count() for n in (3, 4)] == [3, 4]
    for gone in (0, 1, 2, 5):
        with pytest.raises(lake.NoSuchVersionError):
            lake.read_table(spark, path, version=gone)
    with pytest.raises(lake.NoSuchVersionError):
        lake.read_table(spark, settings.path("never written"))


def test_only_files_of_this_process_are_removed(spark, settings, monkeypatch):
    path = settings.path("numbers")
    lake.overwrite_table(spark.range(1), path)
    monkeypatch.setattr(lake, "_made", set())  # as if another process had written it
    lake.overwrite_table(spark.range(2), path)
    left = lake.clean_up(spark, path, keep=1)
    assert len(left) == 2 and all(os.path.exists(p) for p in left)
    with pytest.raises(ValueError):
        lake.remove_made(spark, left[0])
    with pytest.raises(lake.NoSuchVersionError):
        lake.read_table(spark, path, version=1)


def test_partition_values_with_odd_characters(spark, settings):
    path = settings.path("odd")
    rows = [("a, b", 1), ("x=y/z", 2), (None, 3), ("é {1}", 4), ("50%", 5), ("007", 6)]
    lake.overwrite_table(spark.createDataFrame(rows, "area string, n int"), path, partition_by=["area"])
    assert rows_of(lake.read_table(spark, path)) == Counter(rows)
    table = lake.latest_version(spark, path)
    lake.replace_partitions(spark.createDataFrame([("new", 7)], "area string, n int"), path, table, "area", ["a, b", None, "x=y/z"])
    assert {r.n for r in lake.read_table(spark, path).collect()} == {4, 5, 6, 7}


def test_registry_history_decides_by_event_time(spark, settings):
    early, late = spark.createDataFrame([("a", "t", "north", "x")], REGISTRY), spark.createDataFrame([("a", "t", "south", "x")] * 2, REGISTRY)
    jobs.keep_registry_version(late, dt.datetime(2024, 3, 3), settings)
    jobs.keep_registry_version(early, dt.datetime(2024, 3, 2), settings)
    times = ["2024-03-01T23:59:59.999999Z", "2024-03-02T00:00:00Z", "2024-03-02T23:00:00-02:00", "2024-03-04T00:00:00Z"]
    readings = spark.createDataFrame([(100 * i, "a", 1, None, t, dt.date(2024, 3, 4)) for i, t in enumerate(times)], RAW)
    found = averages_over_registry_history(readings, jobs.read_registry_history(spark, settings))
    assert rows_of(found) == Counter([("north", 1, 100.0, 1.0, None), ("south", 4, 250.0, 1.0, None)])


@pytest.mark.parametrize("piece", [1, 3600, 10**9])
def test_episodes_equal_a_walk_through_each_device(spark, piece):
    raw = spark.createDataFrame(made_readings(), RAW)
    levels = {}
    for r in cleanse_readings(raw).filter("device IS NOT NULL").collect():
        levels.setdefault(r.device, {})[r.timestamp] = 0
    for r in raw.collect():
        t = dt.datetime.fromisoformat(r.timestamp[:-1]) if r.timestamp != "n/a" else None
        if t in levels.get(r.device, {}) and (r.received - t.date()).days <= 1:
            levels[r.device][t] = max(levels[r.device][t], r.CO2_level)
    expected = []
    for device, known in levels.items():
        run = []
        for t in [*sorted(known), None]:
            if t and known[t] > 1000:
                run.append(t)
            elif run:
                expected.append((device, run[0], run[-1], len(run), max(known[x] for x in run)))
                run = []
    assert expected and rows_of(co2_episodes(raw, piece_seconds=piece)) == Counter(expected)
