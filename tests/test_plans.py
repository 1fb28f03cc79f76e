"""Physical plans: pruned scans, map-side combining before shuffles, no Python evaluation."""

from __future__ import annotations

import re

import pytest

from sensorlake.operators.cleanse import rejected_readings
from sensorlake.plans import snapshot
from tests.conftest import data_dir

SNAPSHOT_QUERIES = [
    name for name in dir(snapshot)
    if not name.startswith("_") and name not in ("read_snapshot_table", "DataFrame", "SparkSession")
    and callable(getattr(snapshot, name))
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", SNAPSHOT_QUERIES)
def test_no_python_evaluation(spark, name):
    plan = plan_of(getattr(snapshot, name)(spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def _exchanges(plan: str) -> int:
    return len(re.findall(r"Exchange hashpartitioning", plan))


def test_cleansing_shuffles_once_after_a_partial_aggregate(spark):
    plan = plan_of(snapshot.cleanse_readings(spark, data_dir("sf0.001")))
    assert _exchanges(plan) == 1
    below = plan.split("Exchange hashpartitioning", 1)[1]
    assert "partial_min" in below


def test_quarantine_joins_no_readings_to_their_keys(spark):
    plan = plan_of(rejected_readings(snapshot.read_snapshot_table(spark, data_dir("sf0.001"), "sensor_readings")))
    assert "Join" not in plan
    assert "partial_count" in plan.rsplit("Exchange hashpartitioning", 1)[1]


def test_reports_join_aggregates_not_readings(spark):
    plan = plan_of(snapshot.sensor_averages(spark, data_dir("sf0.001"))).splitlines()
    joins = [i for i, line in enumerate(plan) if "Join" in line]
    assert joins
    for i in joins:
        # Every path from a join down to a scan passes through an aggregate.
        scans = [j for j in range(i + 1, len(plan)) if "FileScan" in plan[j]]
        for j in scans[:2]:
            assert any("HashAggregate" in line for line in plan[i + 1:j])


def test_scans_read_only_needed_columns(spark):
    df = snapshot.averages_per_area(spark, data_dir("sf0.001"))
    plan = plan_of(df)
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert "struct<CO2_level:bigint,device:string,humidity:bigint,temperature:bigint>" in schemas
    assert "struct<code:string,area:string>" in schemas


def test_lateness_histogram_never_shuffles_rows_only_counts(spark):
    plan = plan_of(snapshot.lateness_histogram(spark, data_dir("sf0.001")))
    assert _exchanges(plan) == 1
    assert "partial_count" in plan.split("Exchange hashpartitioning", 1)[1]
