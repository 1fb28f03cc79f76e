"""Landing readers, lake writes and the jobs, on small landing zones built by the tests.

All device codes, customers and readings below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sensorlake.operators import cleanse
from sensorlake.operators.landing import landing_schema_drift, malformed_lines
from sensorlake.plans import jobs
from sensorlake.settings import LakeSettings
from sensorlake.sources import landing, lake
from sensorlake.streaming.ingest import start_cleanse_stream

DAY1 = [
    '{"device":"a","timestamp":"2024-03-05T10:00:00.000Z","CO2_level":900,"humidity":40,"temperature":20}',
    "",
    '{"device":"a","timestamp":"2024-03-05T12:00:00.000+02:00","CO2_level":950,"humidity":41,"temperature":21}',
    '{"timestamp":"2024-03-04T08:00:00Z","device":"b","CO2_level":"1200","humidity":21.5,"temperature":null}',
    '{"device":"c\\u00e9","timestamp":"2024-03-05 09:00:00.5","CO2_level":700,"battery":3}',
    "#### gateway reboot ####",
    '{"device":"b","timestamp":"2024-03-0',
    "null",
    "[1, 2, 3]",
    '{"device":"a","timestamp":"2024-02-20T00:00:00Z","CO2_level":1,"humidity":1,"temperature":1}',
]
DAY2 = [
    '{"device":"a","timestamp":"2024-03-05T10:00:00.000Z","CO2_level":100,"humidity":40,"temperature":20}',
    '{"device":"b","timestamp":"2024-03-06T01:00:00Z","CO2_level":800,"humidity":50,"temperature":19}',
    '{"device":"d","timestamp":"2024-03-09T00:00:00Z","CO2_level":600,"humidity":55,"temperature":18}',
]
DAY3 = [
    '{"device":"b","timestamp":"2024-03-06T01:00:00Z","CO2_level":10,"humidity":50,"temperature":19}',
    '{"device":"a","timestamp":"2024-03-07T00:00:00Z","CO2_level":500,"humidity":45,"temperature":22}',
]
REGISTRY_CSV = (
    "code,type,area,customer\n"
    'a,capacitive,north,"Acme, ""North"" Ltd"\n'
    "b,resistive,,Beta\n"
    '000000000102,infrared,"",Gamma\n'
    "cé,thermal,public ,\n"
    "a,capacitive,east,Acme\n"
)


def write_day(root, day, name, lines):
    folder = os.path.join(root, f"received={day}")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


@pytest.fixture()
def zone(workdir):
    data = os.path.join(workdir, "landing", "data")
    write_day(data, "2024-03-05", "gw-1-1.json", DAY1)
    write_day(data, "2024-03-06", "gw-1-2.json", DAY2)
    devices = os.path.join(workdir, "landing", "devices")
    os.makedirs(devices)
    with open(os.path.join(devices, "devices.csv"), "w", encoding="utf-8") as fh:
        fh.write(REGISTRY_CSV)
    return {"data": data, "csv": os.path.join(devices, "devices.csv"),
            "settings": LakeSettings(lake_path=os.path.join(workdir, "lake"))}


def test_landing_readings_one_row_per_non_empty_line(spark, zone):
    df = landing.read_landing_readings(spark, zone["data"])
    assert df.columns == ["CO2_level", "device", "humidity", "temperature", "timestamp", "received"]
    rows = df.collect()
    assert len(rows) == len(DAY1) - 1 + len(DAY2)
    b = [r for r in rows if r.device == "b" and r.received == dt.date(2024, 3, 5)][0]
    assert (b.CO2_level, b.humidity, b.temperature) == (None, None, None)
    assert any(r.device == "cé" and r.timestamp == "2024-03-05 09:00:00.5" for r in rows)
    assert sum(1 for r in rows if r.device is None and r.timestamp is None) == 4


def test_landing_lines_are_numbered_and_malformed_ones_found(spark, zone):
    lines = landing.read_landing_lines(spark, zone["data"])
    got = {(r.file, r.line_no): r.line for r in lines.collect()}
    assert got[("gw-1-1.json", 6)] == "#### gateway reboot ####"
    assert got[("gw-1-1.json", 2)] == ""
    assert len(got) == len(DAY1) + len(DAY2)
    bad = sorted((r.line_no, r.line) for r in malformed_lines(lines).collect())
    assert [n for n, _ in bad] == [6, 7, 8, 9]


def test_schema_drift_names_fields_and_kinds(spark, zone):
    lines = landing.read_landing_lines(spark, zone["data"])
    out = {(r.received, r.field, r.kind): r.lines for r in landing_schema_drift(lines).collect()}
    d = dt.date(2024, 3, 5)
    assert out == {(d, "CO2_level", "wrong_type"): 1, (d, "humidity", "wrong_type"): 1,
                   (d, "battery", "unexpected_field"): 1}


def test_schema_drift_reports_every_number_that_reads_as_null(spark):
    values = {"21": False, "21.0": True, "100.0": True, "1e2": True, "-5": False, str(2**70): True, "null": False}
    rows = [(dt.date(2024, 3, 1 + i), f'{{"humidity":{v}}}') for i, v in enumerate(values)]
    lines = spark.createDataFrame(rows, "received date, line string")
    found = {r.received.day - 1 for r in landing_schema_drift(lines).collect()}
    assert found == {i for i, wrong in enumerate(values.values()) if wrong}


def test_registry_round_trip_keeps_text(spark, zone):
    stored = jobs.load_device_registry(spark, zone["csv"], zone["settings"]).collect()
    got = Counter(tuple(r) for r in stored)
    assert got == Counter([
        ("a", "capacitive", "north", 'Acme, "North" Ltd'),
        ("b", "resistive", None, "Beta"),
        ("000000000102", "infrared", None, "Gamma"),
        ("cé", "thermal", "public ", None),
        ("a", "capacitive", "east", "Acme"),
    ])


def test_registry_reload_replaces_rows_schema_and_folders(spark, zone):
    settings = zone["settings"]
    stand_in = spark.createDataFrame([("z", "t", "WEST", "old", "note")], "code string, type string, "
                                     "area string, customer string, note string")
    jobs.write_registry(stand_in, settings)
    jobs.load_device_registry(spark, zone["csv"], settings)
    stored = lake.latest_version(spark, settings.path(settings.registry_table))
    assert "note" not in stored.schema.fieldNames()
    assert {lake.partition_value(f, "area") for f in stored.folders} == {None, "north", "east", "public "}
    assert jobs.read_registry(spark, settings).count() == 5


def test_raw_archive_refuses_a_new_column(spark, zone):
    settings = zone["settings"]
    raw = jobs.archive_landing_readings(spark, zone["data"], settings)
    before = Counter(raw.collect())
    with pytest.raises(lake.SchemaMismatchError, match="battery"):
        jobs.write_raw_archive(
            landing.read_landing_readings(spark, zone["data"]).withColumn("battery", F.lit(1)), settings)
    assert Counter(jobs.read_raw_archive(spark, settings).collect()) == before


def test_many_small_landing_files_become_few_archive_files(spark, workdir):
    for n in range(120):
        write_day(workdir, f"2024-03-0{5 + n % 2}", f"{n}.json", DAY1[:1])
    settings = LakeSettings(lake_path=os.path.join(workdir, "lake"))
    archive = jobs.archive_landing_readings(spark, workdir, settings)
    assert archive.count() == 120
    assert len(archive.inputFiles()) == 2


def test_ingest_equals_cleansing_and_reruns_change_nothing(spark, zone):
    settings = zone["settings"]
    first = Counter(jobs.ingest_readings(spark, zone["data"], settings).collect())
    expected = Counter(cleanse.cleanse_readings(landing.read_landing_readings(spark, zone["data"])).collect())
    assert first == expected
    # Debris of an interrupted write must not show in the table.
    stray = os.path.join(settings.path(settings.cleansed_table), "_write=2-stopped", "event_date=2024-01-01")
    os.makedirs(stray)
    open(os.path.join(stray, "part-stray.parquet"), "w").close()
    second = Counter(jobs.ingest_readings(spark, zone["data"], settings).collect())
    assert second == first
    stored = lake.latest_version(spark, settings.path(settings.cleansed_table))
    assert sorted(lake.partition_value(f, "event_date") for f in stored.folders) == [
        "2024-03-04", "2024-03-05", "2024-03-06", "2024-03-09"]
    rejected = jobs.read_rejected(spark, settings)
    assert rejected.count() + sum(first.values()) == landing.read_landing_readings(spark, zone["data"]).count()


def test_end_to_end_reports(spark, zone):
    settings = zone["settings"]
    reports = {(r.grain, r.bucket): r.mean_CO2_level
               for r in jobs.telemetry_end_to_end(spark, zone["csv"], zone["data"], settings).collect()}
    # a is listed twice (north, east) and keeps its first-arrived 900; b's area
    # is empty and reads back NULL; d is not registered.
    assert reports == {("area", "north"): 900.0, ("area", "east"): 900.0, ("area", "public "): 700.0,
                       ("area", None): 800.0, ("month", "2024-03"): 825.0}


def _files(settings):
    root = settings.path(settings.cleansed_table)
    return {os.path.join(d, f) for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


def test_stream_equals_batch_and_restarts_without_repeats(spark, zone):
    settings = zone["settings"]
    jobs.load_device_registry(spark, zone["csv"], settings)
    checkpoint = os.path.join(settings.lake_path, "_checkpoints", "cleanse")
    q = start_cleanse_stream(spark, zone["data"], settings, checkpoint, publish_reports=True,
                             max_files_per_trigger=1)
    q.awaitTermination()
    write_day(zone["data"], "2024-03-07", "gw-1-3.json", DAY3)
    q = start_cleanse_stream(spark, zone["data"], settings, checkpoint, publish_reports=True,
                             max_files_per_trigger=1)
    q.awaitTermination()
    raw = landing.read_landing_readings(spark, zone["data"])
    assert Counter(jobs.read_cleansed(spark, settings).collect()) == Counter(cleanse.cleanse_readings(raw).collect())
    # The restart archived only the new file: every landing line exactly once.
    assert Counter(jobs.read_raw_archive(spark, settings).collect()) == Counter(raw.collect())
    streamed = Counter(tuple(r) for r in jobs.read_reports(spark, settings).collect())
    batch_settings = LakeSettings(lake_path=settings.lake_path + "_batch")
    batch = jobs.telemetry_end_to_end(spark, zone["csv"], zone["data"], batch_settings)
    assert streamed == Counter(tuple(r) for r in batch.collect())


def test_command_line_runs_the_jobs(spark, zone):
    from sensorlake import cli

    lake_path = zone["settings"].lake_path
    cli.main(["end-to-end", "--registry", zone["csv"], "--data", zone["data"], "--lake", lake_path])
    cli.main(["ingest-day", "--data", zone["data"], "--lake", lake_path, "--day", "2024-03-06"])
    cli.main(["publish", "--lake", lake_path])
    reports = {(r.grain, r.bucket): r.mean_CO2_level for r in jobs.read_reports(spark, zone["settings"]).collect()}
    assert reports[("month", "2024-03")] == 825.0
    stream_lake = lake_path + "_stream"
    cli.main(["load-registry", "--registry", zone["csv"], "--lake", stream_lake])
    cli.main(["stream", "--data", zone["data"], "--lake", stream_lake, "--checkpoint", stream_lake + "/_cp",
              "--publish"])
    streamed = {(r.grain, r.bucket): r.mean_CO2_level
                for r in jobs.read_reports(spark, LakeSettings(lake_path=stream_lake)).collect()}
    assert streamed == reports


def test_empty_landing_zone_gives_empty_tables(spark, workdir):
    data = os.path.join(workdir, "landing", "data")
    os.makedirs(data)
    devices = os.path.join(workdir, "devices.csv")
    with open(devices, "w", encoding="utf-8") as fh:
        fh.write("code,type,area,customer\n")
    settings = LakeSettings(lake_path=os.path.join(workdir, "lake"))
    assert landing.read_landing_lines(spark, data).count() == 0
    reports = jobs.telemetry_end_to_end(spark, devices, data, settings)
    assert reports.count() == 0
    assert jobs.read_cleansed(spark, settings).count() == 0
    assert jobs.read_raw_archive(spark, settings).count() == 0
    assert jobs.read_registry(spark, settings).count() == 0


def test_line_numbers_survive_files_split_across_tasks(spark, workdir):
    data = os.path.join(workdir, "data")
    lines = [f'{{"device":"d{i % 7}","timestamp":"2024-03-05T10:{i % 60:02d}:00Z","CO2_level":{i}}}'
             if i % 9 else "" for i in range(1, 400)]
    write_day(data, "2024-03-05", "gw-9-1.json", lines)
    write_day(data, "2024-03-06", "gw-9-2.json", lines[:37])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        got = {(r.file, r.line_no): r.line for r in landing.read_landing_lines(spark, data).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    want = {("gw-9-1.json", i + 1): line for i, line in enumerate(lines)}
    want.update({("gw-9-2.json", i + 1): line for i, line in enumerate(lines[:37])})
    assert got == want


def test_one_reader_detects_registry_and_readings(spark, zone, workdir):
    kind, registry = landing.read_landing(spark, zone["csv"])
    assert kind == "registry_csv" and registry.columns == ["code", "type", "area", "customer"]
    assert registry.count() == 5
    kind, readings = landing.read_landing(spark, zone["data"])
    assert kind == "readings_json" and readings.count() == len(DAY1) - 1 + len(DAY2)
    one_file = os.path.join(zone["data"], "received=2024-03-06", "gw-1-2.json")
    kind, single = landing.read_landing(spark, one_file)
    assert kind == "readings_json"
    assert {r.received for r in single.collect()} == {dt.date(2024, 3, 6)}
    # Files without a telling extension are recognised by their first line.
    plain = os.path.join(workdir, "export")
    os.makedirs(plain)
    with open(os.path.join(plain, "part-1"), "w", encoding="utf-8") as fh:
        fh.write("code,type,area,customer\nz,t,north,x\n")
    kind, sniffed = landing.read_landing(spark, plain)
    assert kind == "registry_csv" and sniffed.first().code == "z"
