"""Event-time parsing, dates and month labels, independent of the session zone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sensorlake.functions.time import lag_days, local_date, month_label, parse_instant

UTC = dt.timezone.utc

# (text, expected UTC instant or None)
CASES = [
    ("2024-03-05T10:00:00.123Z", dt.datetime(2024, 3, 5, 10, 0, 0, 123000)),
    ("2024-03-05T12:00:00.000+02:00", dt.datetime(2024, 3, 5, 10, 0, 0)),
    ("2024-03-05T05:00:00.000-05:00", dt.datetime(2024, 3, 5, 10, 0, 0)),
    ("2024-03-05T15:30:00+05:30", dt.datetime(2024, 3, 5, 10, 0, 0)),
    ("2024-03-05T10:00:00Z", dt.datetime(2024, 3, 5, 10, 0, 0)),
    ("2024-03-05 10:00:00.123", dt.datetime(2024, 3, 5, 10, 0, 0, 123000)),
    ("2024-03-05", dt.datetime(2024, 3, 5)),
    ("  2024-03-05T10:00:00Z  ", dt.datetime(2024, 3, 5, 10, 0, 0)),
    ("2024-03-05T10:00", dt.datetime(2024, 3, 5, 10, 0, 0)),
    ("2024-03-05T10:00Z", dt.datetime(2024, 3, 5, 10, 0, 0)),
    ("2024-03-05T10:00+01:00", dt.datetime(2024, 3, 5, 9, 0, 0)),
    ("2024-03-05T10:00:00.5", dt.datetime(2024, 3, 5, 10, 0, 0, 500000)),
    ("2024-02-29T23:59:59.999Z", dt.datetime(2024, 2, 29, 23, 59, 59, 999000)),
    ("2024-02-30T10:00:00.000Z", None),
    ("2024-13-01T00:00:00.000Z", None),
    ("2024-03-05T24:00:00Z", None),
    ("n/a", None),
    ("NaN", None),
    ("unknown", None),
    ("--", None),
    ("", None),
    ("05/03/2024 10:00:00", None),
    ("2024", None),
    ("2024-3-5T10:00:00Z", None),
    ("2024-03-05T10:00:00+0530", None),
    ("2024-03-05Z", None),
    (None, None),
]


def _frame(spark):
    return spark.createDataFrame([(t,) for t, _ in CASES], "t string")


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_parse_instant_is_strict_and_session_independent(spark, session_zone):
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        rows = _frame(spark).select(F.unix_micros(parse_instant("t")).alias("us")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for (text, want), row in zip(CASES, rows):
        if want is None:
            assert row.us is None, text
        else:
            want_us = int(want.replace(tzinfo=UTC).timestamp() * 1_000_000)
            assert row.us == want_us, text


def test_text_without_zone_is_read_in_the_given_zone(spark):
    df = spark.createDataFrame([("2024-03-31 23:30:00",), ("2024-03-31T23:30:00Z",)], "t string")
    rows = df.select(
        F.unix_micros(parse_instant("t", "Europe/Rome")).alias("us"),
        month_label(parse_instant("t", "Europe/Rome"), "Europe/Rome").alias("m"),
    ).collect()
    # 23:30 wall clock in Rome (UTC+2 after the March change) is 21:30 UTC.
    assert rows[0].us == int(dt.datetime(2024, 3, 31, 21, 30, tzinfo=UTC).timestamp() * 1_000_000)
    assert rows[0].m == "2024-03"
    # The same instant written in UTC falls in April in Rome.
    assert rows[1].m == "2024-04"


def test_dates_months_and_lag_in_utc(spark):
    df = spark.createDataFrame(
        [("2024-03-31T23:30:00Z", "2024-04-01"), ("2024-04-01T00:30:00+02:00", "2024-03-30"),
         ("2024-03-01T23:59:59.999Z", "2024-03-03"), ("bad", "2024-03-03")],
        "t string, received string",
    )
    rows = df.select(
        local_date(parse_instant("t")).alias("d"),
        month_label(parse_instant("t")).alias("m"),
        lag_days("received", parse_instant("t")).alias("lag"),
    ).collect()
    assert [r.d for r in rows] == [dt.date(2024, 3, 31), dt.date(2024, 3, 31), dt.date(2024, 3, 1), None]
    assert [r.m for r in rows] == ["2024-03", "2024-03", "2024-03", None]
    assert [r.lag for r in rows] == [1, -1, 2, None]


def test_dates_before_the_epoch_floor_correctly(spark):
    df = spark.createDataFrame([("1969-12-31T23:59:59Z",)], "t string")
    assert df.select(local_date(parse_instant("t")).alias("d")).first().d == dt.date(1969, 12, 31)


@pytest.mark.parametrize("session_zone", ["America/New_York", "Asia/Kolkata"])
def test_reports_do_not_depend_on_the_session_zone(spark, session_zone):
    from sensorlake.plans import snapshot
    from tests.conftest import data_dir

    def run():
        rows = snapshot.sensor_averages(spark, data_dir("sf0.001")).collect()
        lags = snapshot.lateness_histogram(spark, data_dir("sf0.001")).collect()
        return sorted(map(tuple, rows), key=repr), sorted(map(tuple, lags), key=repr)

    utc = run()
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        other = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
