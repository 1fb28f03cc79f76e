"""Cleansing rules on small hand-built readings: lateness, dedup, survivors, rejects."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from sensorlake.operators import cleanse

RAW = "CO2_level bigint, device string, humidity bigint, temperature bigint, timestamp string, received string"


def readings(spark, rows):
    return spark.createDataFrame(rows, RAW)


def test_late_arrival_is_dropped(spark):
    df = readings(spark, [
        (410, "roof", 40, 21, "2023-11-30T06:00:00Z", "2023-12-02"),
        (420, "cellar", 85, 9, "2023-11-30T06:00:00Z", "2023-12-01"),
        (430, "hall", 45, 20, "2023-11-30T06:00:00Z", "2023-11-30"),
        (440, "yard", 90, 2, "2023-11-30T06:00:00Z", "2023-12-31"),
    ])
    out = cleanse.cleanse_readings(df)
    assert sorted(r.device for r in out.collect()) == ["cellar", "hall"]
    assert out.columns == ["CO2_level", "device", "humidity", "temperature", "timestamp", "received"]
    assert out.schema["timestamp"].dataType.simpleString() == "timestamp"
    assert out.schema["received"].dataType.simpleString() == "date"


def test_exact_duplicates_are_kept_once(spark):
    copy = (600, "roof", 50, 12, "2023-12-24T18:30:00Z", "2023-12-24")
    others = [(610, "roof", 50, 12, "2023-12-24T18:31:00Z", "2023-12-24"), (600, "hall", 50, 12, "2023-12-24T18:30:00Z", "2023-12-24")]
    out = cleanse.cleanse_readings(readings(spark, [copy, *others, copy, copy]))
    assert sorted((r.device, r.CO2_level) for r in out.collect()) == [("hall", 600), ("roof", 600), ("roof", 610)]


def test_instants_past_the_year_9999_are_unreadable(spark):
    df = readings(spark, [(1, "far", 1, 1, "9999-12-31T23:30:00-05:00", "2024-01-01"), (2, "last", 1, 1, "9999-12-31T23:30:00Z", "2024-01-01")])
    assert [r.device for r in cleanse.cleanse_readings(df).collect()] == ["last"]


def test_month_and_measures(spark):
    df = readings(spark, [(500, "roof", 40, None, "2024-01-31T23:30:00-02:00", "2024-02-01")])
    assert [r.asDict() for r in cleanse.month_and_measures(df).collect()] == [{"month": "2024-02", "CO2_level": 500, "humidity": 40, "temperature": None}]


# Rows of the rule table: registry a -> north, b -> south, c -> NULL area.
EDGE = [
    (100, "a", 1, 1, "2024-03-01T00:00:00.000Z", "2024-03-02"),        # lag 1: kept
    (900, "a", 1, 1, "2024-03-01T23:59:59.999Z", "2024-03-03"),        # lag 2: dropped
    (200, "a", 1, 1, "2024-04-10T08:00:00.000Z", "2024-03-01"),        # future-dated: kept
    (900, "a", 1, 1, "n/a", "2024-03-01"),                             # unreadable: dropped
    (900, "a", 1, 1, "2024-03-05T10:00:00.000Z", None),                # no arrival date: dropped
    (300, "b", 1, 1, "2024-03-05T10:00:00.000Z", "2024-03-05"),        # earliest arrival: kept
    (50, "b", 1, 1, "2024-03-05T12:00:00.000+02:00", "2024-03-06"),    # same instant as above
    (None, "b", 1, 1, "2024-03-05T10:00:00.001Z", "2024-03-05"),       # 1 ms later: own key
    (500, "b", 1, 1, "2024-03-31T23:30:00.000Z", "2024-03-31"),        # March in UTC
    (900, "x", 1, 1, "2024-03-05T10:00:00.000Z", "2024-03-05"),        # unregistered
    (900, None, 1, 1, "2024-03-05T10:00:00.000Z", "2024-03-05"),       # NULL device
    (900, None, 1, 1, "2024-03-05T10:00:00.000Z", "2024-03-05"),       # NULL device copy
    (700, "c", 1, 1, "2024-03-06T10:00:00.000Z", "2024-03-06"),        # NULL area
]


def test_edge_rules(spark):
    out = cleanse.cleanse_readings(readings(spark, EDGE)).collect()
    assert len(out) == 8
    by_key = {(r.device, r.timestamp): r for r in out}
    survivor = by_key[("b", dt.datetime(2024, 3, 5, 10, 0))]
    assert survivor.CO2_level == 300 and survivor.received == dt.date(2024, 3, 5)
    assert sum(1 for r in out if r.device is None) == 1
    assert ("a", dt.datetime(2024, 4, 10, 8, 0)) in by_key


def test_late_resend_never_displaces_an_on_time_copy(spark):
    base = EDGE + [(1, "a", 1, 1, "2024-03-01T00:00:00.000Z", "2024-03-09")]
    out = cleanse.cleanse_readings(readings(spark, base)).collect()
    kept = [r for r in out if r.device == "a" and r.timestamp == dt.datetime(2024, 3, 1)]
    assert [r.CO2_level for r in kept] == [100]


def test_survivor_is_earliest_arrival_then_smallest_measures(spark):
    ts = "2024-03-05T10:00:00Z"
    df = readings(spark, [
        (500, "d", 1, 1, ts, "2024-03-06"),
        (400, "d", 2, 1, ts, "2024-03-05"),
        (400, "d", 1, 9, ts, "2024-03-05"),
        (None, "d", 5, 5, ts, "2024-03-05"),
    ])
    row = cleanse.cleanse_readings(df).first()
    assert (row.CO2_level, row.humidity, row.temperature) == (None, 5, 5)


def test_cleansing_is_idempotent_and_leaves_unique_keys(spark):
    once = cleanse.cleanse_readings(readings(spark, EDGE))
    as_text = once.withColumn("timestamp", F.date_format("timestamp", "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"))
    twice = cleanse.cleanse_readings(as_text)
    assert Counter(once.collect()) == Counter(twice.collect())
    assert once.count() == once.select("device", "timestamp").distinct().count()


def test_result_does_not_depend_on_partitioning(spark):
    df = readings(spark, EDGE * 3)
    a = cleanse.cleanse_readings(df.repartition(1)).collect()
    b = cleanse.cleanse_readings(df.repartition(7)).collect()
    assert Counter(a) == Counter(b)


def test_dedup_keeps_late_rows_and_groups_null_instants_per_device(spark):
    out = cleanse.dedup_readings(readings(spark, EDGE)).collect()
    keys = {(r.device, r.timestamp) for r in out}
    assert ("a", dt.datetime(2024, 3, 1, 23, 59, 59, 999000)) in keys
    assert ("a", None) in keys
    assert len(out) == len(keys)


def test_drop_late_keeps_text_and_repeats(spark):
    rows = EDGE + [EDGE[0]]
    out = cleanse.drop_late_readings(readings(spark, rows)).collect()
    assert dict(cleanse.drop_late_readings(readings(spark, rows)).dtypes)["timestamp"] == "string"
    assert sum(1 for r in out if r.timestamp == "2024-03-01T00:00:00.000Z") == 2
    assert all(r.timestamp not in ("n/a",) for r in out)


def test_every_row_is_kept_or_rejected_once(spark):
    rows = EDGE + [EDGE[5], EDGE[5], EDGE[6]]
    df = readings(spark, rows)
    kept = cleanse.cleanse_readings(df).count()
    rejected = cleanse.rejected_readings(df).collect()
    assert kept + len(rejected) == len(rows)
    reasons = sorted(r.reason for r in rejected)
    assert reasons.count("unreadable_time") == 1
    assert reasons.count("late") == 2
    # b@10:00 has five on-time copies, the NULL device two: 4 + 1 duplicates.
    assert reasons.count("duplicate") == 5


def test_conflicting_duplicates_counts_copies_and_variants(spark):
    rows = EDGE + [EDGE[5]]
    out = {(r.device, r.timestamp): (r.copies, r.variants)
           for r in cleanse.conflicting_duplicates(readings(spark, rows)).collect()}
    assert out == {("b", dt.datetime(2024, 3, 5, 10, 0)): (3, 2)}


def test_quality_per_arrival_day_adds_up(spark):
    df = readings(spark, EDGE)
    rows = cleanse.ingest_quality_by_arrival_day(df).collect()
    for r in rows:
        assert r.raw_rows == r.unreadable + r.late + r.on_time
    assert sum(r.new_keys for r in rows) == cleanse.cleanse_readings(df).count()
    # A row without an arrival date is counted in its own NULL-date row, as late.
    assert sum(r.raw_rows for r in rows) == len(EDGE)


def test_lateness_histogram_counts_signed_lags(spark):
    out = {r.lag_days: r.readings for r in cleanse.lateness_histogram(readings(spark, EDGE)).collect()}
    assert out[-40] == 1 and out[2] == 1 and out[1] == 2
    assert None not in out


def test_a_time_is_parsed_once_for_each_reading(spark):
    df = readings(spark, [(410, "roof", 40, 21, "2023-11-30T06:00:00Z", "2023-12-02")])
    for cleansed in (cleanse.copies_per_key(cleanse.classify_readings(df)), cleanse.cleanse_readings(df)):
        plan = cleansed._jdf.queryExecution().optimizedPlan().toString()
        lines = [line for line in plan.splitlines() if "RLIKE" in line]
        assert len(lines) == 1 and "Generate explode" in lines[0] and lines[0].count("RLIKE") <= 2
