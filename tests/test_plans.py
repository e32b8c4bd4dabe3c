"""Plan shape: batch jobs stay in the JVM, pair nothing with everything, and push filters to scans."""

import pytest

from storeline.plans import queries
from tests.conftest import data_root

BATCH_JOBS = [name for name in dir(queries) if not name.startswith("_") and callable(getattr(queries, name))
              and getattr(getattr(queries, name), "__module__", "") == queries.__name__]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(BATCH_JOBS))
def test_no_python_or_cartesian_operators(spark, name):
    plan = physical_plan(getattr(queries, name)(spark, data_root("sf0.001")))
    assert [op for op in FORBIDDEN if op in plan] == []


def test_filters_and_columns_reach_the_scan(spark):
    plan = physical_plan(queries.orders_to_deliver(spark, data_root("sf0.001")))
    scan = next(line for line in plan.split("\n") if "FileScan parquet" in line)
    assert "EqualTo(status,CREATED)" in scan
    assert "ReadSchema: struct<order_id:bigint,status:string,email:string>" in scan
    plan = physical_plan(queries.validate_orders(spark, data_root("sf0.001")))
    assert "EqualTo(action,order)" in plan
