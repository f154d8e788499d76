"""Physical plans: filters and column pruning reach the scans, no Python evaluation, partition pruning."""

import pytest
from pyspark.sql import functions as F

from cabflow.operators import zones
from cabflow.plans import  payments, rides, warehouse
from cabflow.sources.tables import read_table
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_period_filter_and_columns_reach_the_trip_scan(spark):
    root = data_dir("sf0.001")
    rates = zones.ride_rates(read_table(spark, root, "taxi_trips"), read_table(spark, root, "taxi_zones"))
    plan = _plan(rates)
    assert "PushedFilters: [IsNotNull(pickup_datetime), GreaterThan(pickup_datetime" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "pickup_datetime" in line][0]
    assert "fare_amount" not in scan and "total_amount" in scan


@pytest.mark.parametrize("job", [
    
    payments.top_drivers_by_area, rides.ride_grid_cells, warehouse.trip_file_rejects,
    warehouse.trip_file_audit, warehouse.configured_field_extract,
])
def test_jobs_run_without_python_evaluation(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_stage_reads_prune_partitions(spark, scratch):
    root = data_dir("sf0.001")
    warehouse.write_stage(warehouse.classified_lines(spark, root), f"{scratch}/stage")
    df = warehouse.read_stage(spark, f"{scratch}/stage").where(
        (F.col("taxi_type") == "yellow") & (F.col("trip_year") == "2017"))
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(taxi_type" in plan and "(trip_year" in plan
