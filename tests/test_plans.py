"""Physical plan checks: partial top-1, dimension broadcast, no Python in the hot path,
pruned scans and pruned merge targets."""

from pingflow.operators import positions
from pingflow.plans import batch
from tests.conftest import data_dir


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_per_truck_limits_before_the_shuffle(spark):
    p = plan(batch.latest_per_truck(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in p and "Partial" in p and "Final" in p


def test_small_dimension_is_broadcast(spark, scratch):
    pings = spark.range(1000).selectExpr("concat('T', cast(id % 10 as string)) AS truck_id", "id AS n")
    spark.createDataFrame(
        [("T1", "Volvo", "VNL", 1, "Gary", "MW", "Ann")],
        "truck_id string, make string, model string, capacity_lbs int, home_depot string, region string, driver string",
    ).write.parquet(f"{scratch}/dim")
    dim = spark.read.parquet(f"{scratch}/dim")  # file size gives the planner a measured size
    assert "BroadcastHashJoin" in plan(positions.enrich(pings, dim))


def test_no_python_in_silver_plan(spark):
    p = plan(batch.silver_batch(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert node not in p


def test_register_scan_reads_only_needed_columns(spark):
    p = plan(batch.register_duplicate_rows(spark, data_dir("sf0.001")))
    assert "exported_at" not in p.split("ReadSchema")[1].split("\n")[0]
