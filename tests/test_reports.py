"""Registry join and mean reports on small hand-built tables."""

from __future__ import annotations

import datetime as dt

import pytest

from sensorlake.operators import averages, cleanse, registry

RAW = "CO2_level bigint, device string, humidity bigint, temperature bigint, timestamp string, received string"
REG = "code string, type string, area string, customer string"


def _means(df, key):
    return {r[key]: (r.mean_CO2_level, r.mean_humidity, r.mean_temperature) for r in df.collect()}


@pytest.fixture()
def sample(spark):
    readings = spark.createDataFrame([
        (400, "roof", 30, 10, "2023-12-31T12:00:00Z", "2023-12-31"),
        (600, "roof", 50, 20, "2024-01-01T12:00:00Z", "2024-01-01"),
        (1100, "shed", 70, 30, "2024-01-02T12:00:00Z", "2024-01-02"),
        (800, "hall", 40, 22, "2024-01-03T12:00:00Z", "2024-01-03"),
    ], RAW)
    reg = spark.createDataFrame([("roof", "infrared", "public", "p"), ("shed", "resistive", "public", "q"), ("hall", "thermal", "industrial", "r")], REG)
    return readings, reg


def test_area_and_month_means(sample):
    readings, reg = sample
    assert _means(averages.averages_per_area(readings, reg), "area") == {"public": (700.0, 50.0, 20.0), "industrial": (800.0, 40.0, 22.0)}
    months = _means(averages.averages_per_month(readings, reg), "month")
    assert months == {"2023-12": (400.0, 30.0, 10.0), "2024-01": (pytest.approx(2500 / 3), pytest.approx(160 / 3), 24.0)}


def test_both_reports_stack_with_grain(sample):
    rows = averages.sensor_averages(*sample).collect()
    assert sorted((r.grain, r.bucket) for r in rows) == [("area", "industrial"), ("area", "public"), ("month", "2023-12"), ("month", "2024-01")]


def test_means_of_extreme_values_do_not_overflow(spark):
    top = 2**63 - 1
    readings = spark.createDataFrame([(top, "roof", 1, 1, "2024-01-01T12:00:00Z", "2024-01-01"), (top, "roof", 1, 1, "2024-01-01T13:00:00Z", "2024-01-01")], RAW)
    reg = spark.createDataFrame([("roof", "infrared", "public", "p")] * 2, REG)
    assert _means(averages.averages_per_area(readings, reg), "area")["public"][0] == float(top)


# Made-up rule table: registry a -> north, b -> south, c -> NULL area.
EDGE_READINGS = [
    (100, "a", 1, 1, "2024-03-01T00:00:00.000Z", "2024-03-02"),
    (900, "a", 1, 1, "2024-03-01T23:59:59.999Z", "2024-03-03"),
    (200, "a", 1, 1, "2024-04-10T08:00:00.000Z", "2024-03-01"),
    (900, "a", 1, 1, "n/a", "2024-03-01"),
    (900, "a", 1, 1, "2024-03-05T10:00:00.000Z", None),
    (300, "b", 1, 1, "2024-03-05T10:00:00.000Z", "2024-03-05"),
    (50, "b", 1, 1, "2024-03-05T12:00:00.000+02:00", "2024-03-06"),
    (None, "b", 1, 1, "2024-03-05T10:00:00.001Z", "2024-03-05"),
    (500, "b", 1, 1, "2024-03-31T23:30:00.000Z", "2024-03-31"),
    (900, "x", 1, 1, "2024-03-05T10:00:00.000Z", "2024-03-05"),
    (900, None, 1, 1, "2024-03-05T10:00:00.000Z", "2024-03-05"),
    (900, None, 1, 1, "2024-03-05T10:00:00.000Z", "2024-03-05"),
    (700, "c", 1, 1, "2024-03-06T10:00:00.000Z", "2024-03-06"),
]
EDGE_REGISTRY = [("a", "t", "north", "x"), ("b", "t", "south", "y"), ("c", "t", None, "z")]


def test_reports_over_cleansed_rule_table(spark):
    cleansed = cleanse.cleanse_readings(spark.createDataFrame(EDGE_READINGS, RAW))
    reg = spark.createDataFrame(EDGE_REGISTRY, REG)
    assert averages.enrich_readings(cleansed, reg).count() == 6
    area = {k: v[0] for k, v in _means(averages.averages_per_area(cleansed, reg), "area").items()}
    assert area == {"north": 150.0, "south": 400.0, None: 700.0}
    month = {k: v[0] for k, v in _means(averages.averages_per_month(cleansed, reg), "month").items()}
    assert month == {"2024-03": 400.0, "2024-04": 200.0}
    rome = {k: v[0] for k, v in _means(averages.averages_per_month(cleansed, reg, "Europe/Rome"), "month").items()}
    # 2024-03-31T23:30Z is already April in Rome.
    assert rome == {"2024-03": pytest.approx(1100 / 3), "2024-04": 350.0}


def test_repeated_code_counts_readings_again(spark):
    cleansed = cleanse.cleanse_readings(spark.createDataFrame(EDGE_READINGS, RAW))
    reg = spark.createDataFrame(EDGE_REGISTRY + [("a", "t", "east", "x")], REG)
    assert averages.enrich_readings(cleansed, reg).count() == 8
    area = {k: v[0] for k, v in _means(averages.averages_per_area(cleansed, reg), "area").items()}
    assert area["east"] == 150.0
    month = {k: v[0] for k, v in _means(averages.averages_per_month(cleansed, reg), "month").items()}
    assert month["2024-03"] == 340.0


def test_all_null_measure_gives_null_mean(spark):
    readings = spark.createDataFrame([(None, "a", None, 5, "2024-03-01T00:00:00Z", "2024-03-01")], RAW)
    reg = spark.createDataFrame([("a", "t", "north", "x")], REG)
    row = averages.averages_per_area(readings, reg).first()
    assert (row.mean_CO2_level, row.mean_humidity, row.mean_temperature) == (None, None, 5.0)


def test_area_text_is_compared_exactly(spark):
    readings = spark.createDataFrame([
        (1, "a", 1, 1, "2024-03-01T00:00:00Z", "2024-03-01"),
        (3, "b", 1, 1, "2024-03-01T00:00:00Z", "2024-03-01"),
        (5, "c", 1, 1, "2024-03-01T00:00:00Z", "2024-03-01"),
        (7, "d", 1, 1, "2024-03-01T00:00:00Z", "2024-03-01"),
    ], RAW)
    reg = spark.createDataFrame([("a", "t", "residential", "x"), ("b", "t", "Residential", "x"),
                                 ("c", "t", "", "x"), ("d", "t", None, "x")], REG)
    area = {k: v[0] for k, v in _means(averages.averages_per_area(readings, reg), "area").items()}
    assert area == {"residential": 1.0, "Residential": 3.0, "": 5.0, None: 7.0}


def test_registry_duplicate_codes(spark):
    reg = spark.createDataFrame([("a", "t", "north", "x"), ("a", "t", "north", "x"), ("a", "t", None, "x"),
                                 ("b", "t", "south", "y"), ("b", "t", "east", "y"), ("c", "t", "x", "z"),
                                 ("A", "t", "x", "z")], REG)
    out = {r.code: (r.rows, r.areas) for r in registry.registry_duplicate_codes(reg).collect()}
    assert out == {"a": (3, 1), "b": (2, 2)}


def test_unregistered_devices(spark):
    cleansed = cleanse.cleanse_readings(spark.createDataFrame(EDGE_READINGS + [
        (1, "a ", 1, 1, "2024-03-07T00:00:00Z", "2024-03-07"),
    ], RAW))
    reg = spark.createDataFrame(EDGE_REGISTRY, REG)
    out = {r.device: (r.readings, r.first_instant, r.last_instant)
           for r in registry.unregistered_device_readings(cleansed, reg).collect()}
    t = dt.datetime(2024, 3, 5, 10, 0)
    assert out == {"x": (1, t, t), None: (1, t, t),
                   "a ": (1, dt.datetime(2024, 3, 7), dt.datetime(2024, 3, 7))}


def test_means_per_sensor_type(spark):
    cleansed = cleanse.cleanse_readings(spark.createDataFrame(EDGE_READINGS, RAW))
    reg = spark.createDataFrame([("a", "infrared", "north", "x"), ("b", "infrared", "south", "y"),
                                 ("c", None, None, "z"), ("a", "infrared", "east", "x")], REG)
    out = {k: v[0] for k, v in _means(averages.averages_per_registry_column(cleansed, reg, "type"), "type").items()}
    # a's two readings (100, 200) count twice, b's (300, NULL, 500) once.
    assert out == {"infrared": pytest.approx((2 * (100 + 200) + 300 + 500) / 6), None: 700.0}


def test_sentinel_readings_per_device(spark):
    cleansed = cleanse.cleanse_readings(spark.createDataFrame([
        (0, "a", 1, 20, "2024-03-01T00:00:00Z", "2024-03-01"),
        (0, "a", 1, -999, "2024-03-02T00:00:00Z", "2024-03-02"),
        (500, "a", 1, 20, "2024-03-03T00:00:00Z", "2024-03-03"),
        (None, None, 1, -999, "2024-03-04T00:00:00Z", "2024-03-04"),
        (400, "b", None, None, "2024-03-04T00:00:00Z", "2024-03-04"),
    ], RAW))
    out = {r.device: (r.readings, r.CO2_level_sentinels, r.temperature_sentinels, r.first_instant, r.last_instant)
           for r in registry.sentinel_readings(cleansed).collect()}
    assert out == {
        "a": (2, 2, 1, dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 2)),
        None: (1, 0, 1, dt.datetime(2024, 3, 4), dt.datetime(2024, 3, 4)),
    }


def test_device_gap_days(spark):
    cleansed = cleanse.cleanse_readings(spark.createDataFrame([
        (1, "a", 1, 1, "2024-03-01T10:00:00Z", "2024-03-01"),
        (1, "a", 1, 1, "2024-03-01T11:00:00Z", "2024-03-01"),
        (1, "a", 1, 1, "2024-03-04T23:59:59Z", "2024-03-05"),
        (1, "b", 1, 1, "2024-03-02T00:00:00Z", "2024-03-02"),
        (1, "x", 1, 1, "2024-03-01T00:00:00Z", "2024-03-01"),
        (1, "x", 1, 1, "2024-03-09T00:00:00Z", "2024-03-09"),
    ], RAW))
    reg = spark.createDataFrame([("a", "t", "north", "p"), ("b", "t", "north", "q"), ("c", "t", "east", "r")], REG)
    assert [tuple(r) for r in registry.device_gap_days(cleansed, reg).collect()] == [("a", dt.date(2024, 3, 2), dt.date(2024, 3, 3))]
