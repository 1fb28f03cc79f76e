"""Landing files and lines that are not quite as expected. All content is made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

from sensorlake.functions.json_lines import is_json_object, reading_from_json
from sensorlake.operators.landing import landing_schema_drift
from sensorlake.plans import jobs
from sensorlake.settings import LakeSettings
from sensorlake.sources.landing import read_landing_readings, read_registry_csv
from sensorlake.streaming.ingest import start_cleanse_stream

RAW = "CO2_level bigint, device string, humidity bigint, temperature bigint, timestamp string, received string"


def test_only_one_complete_object_is_a_reading(spark):
    good = ['{"device":"b"}', ' {"device":"b"} ', '{"device":"b","x":1,"x":2}', '{"device":"b","x":{"y":[1]}}']
    bad = ['{"device":"b"} trailing', '{"device":"b"}{"device":"c"}', '{"device":"b"} x}', '{"device":"b"}}', '{"device":"b"', "[1]", "null", "{'device':'b'}"]
    lines = spark.createDataFrame([(x,) for x in good + bad], "line string")
    out = {r.line: (r.whole, r.device) for r in lines.select("line", is_json_object("line").alias("whole"), reading_from_json("line")["device"].alias("device")).collect()}
    assert out == {x: (True, "b") for x in good} | {x: (False, None) for x in bad}


def test_registry_columns_go_by_name(spark, workdir):
    path = Path(workdir, "devices.csv")
    path.write_text('code,area,type,customer,floor\n007,north,infrared,"two\nlines",3\n')
    assert [r.asDict() for r in read_registry_csv(spark, str(path)).collect()] == [{"code": "007", "type": "infrared", "area": "north", "customer": "two\nlines"}]
    assert read_registry_csv(spark, str(path), all_columns=True).first().floor == "3"


def test_each_registry_file_goes_by_its_own_header(spark, workdir):
    Path(workdir, "one.csv").write_text("code,type,area,customer\na,t,north,p\n")
    Path(workdir, "two files.csv").write_text("area,code,floor\nsouth,b,3\n")
    found = {tuple(r) for r in read_registry_csv(spark, workdir, all_columns=True).collect()}
    assert found == {("a", "t", "north", "p", None), ("b", None, "south", None, "3")}


def test_drift_leaves_out_what_the_quarantine_calls_malformed(spark):
    lines = [(dt.date(2024, 3, 1), x) for x in ('{"note":1}{"x":2}', '{"bad":1} x}', '{"fine":1}')]
    assert [r.field for r in landing_schema_drift(spark.createDataFrame(lines, "received date, line string")).collect()] == ["fine"]


def line(device: str, instant: str) -> str:
    return f'{{"device":"{device}","timestamp":"{instant}","CO2_level":1,"humidity":1,"temperature":1}}\n'


def test_stream_takes_old_files_and_survives_a_batch_without_on_time_rows(spark, workdir):
    landing, settings = Path(workdir, "data"), LakeSettings(lake_path=f"{workdir}/lake")
    registry = Path(workdir, "devices.csv")
    registry.write_text("code,type,area,customer\na,t,north,p\nb,t,south,q\n")
    jobs.load_device_registry(spark, str(registry), settings)
    day = landing / "received=2024-01-05"
    day.mkdir(parents=True)
    (day / "late.json").write_text(line("a", "2023-12-01T00:00:00Z"))
    (day / "half.json.tmp").write_text(line("z", "2024-01-05T00:00:00Z"))

    def run():
        start_cleanse_stream(spark, str(landing), settings, f"{workdir}/state", publish_reports=True).awaitTermination()

    run()
    (day / "new.json").write_text(line("a", "2024-01-05T00:00:00Z"))
    (day / "old.json").write_text(line("b", "2024-01-05T00:00:00Z"))
    os.utime(day / "old.json", (1_600_000_000, 1_600_000_000))
    run()
    assert sorted(r.device for r in jobs.read_raw_archive(spark, settings).collect()) == ["a", "a", "b"]
    assert sorted(r.device for r in jobs.read_cleansed(spark, settings).collect()) == ["a", "b"]
    assert read_landing_readings(spark, str(landing)).count() == 3


def test_landing_files_are_listed_by_folder(spark, workdir):
    landing = Path(workdir, "data")
    for name in ("received=2024-01-05/a.json", "received=2024-01-05/b c.json", "received=2024-01-06/a.json", "received=2024-01-06/kept apart/a.json", "received=2024-01-06/a.txt", "other/a.json"):
        (landing / name).parent.mkdir(parents=True, exist_ok=True)
        (landing / name).write_text(line(name, "2024-01-05T00:00:00Z"))
    found = read_landing_readings(spark, str(landing))
    assert sorted((r.device, r.received.day) for r in found.collect()) == [("received=2024-01-05/a.json", 5), ("received=2024-01-05/b c.json", 5), ("received=2024-01-06/a.json", 6)]
    assert "InMemoryFileIndex(2 paths)" in found._jdf.queryExecution().executedPlan().toString()
