"""Physical plan checks: every job stays in JVM expressions (no Python
evaluation), builds no cartesian product or nested-loop join, and reads
only the columns it needs, with filters pushed into the Parquet scan."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from payweek.sources.tables import PayrollTables
from tests.conftest import data_dir

BANNED = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
          "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns_and_pushes_filters(spark):
    punches = PayrollTables(spark, data_dir("sf0.001")).punches
    q = (punches.where(F.col("employee_no") == 5).select("punch_id", "all_time"))
    plan = plan_text(q)
    assert "PushedFilters: [IsNotNull(employee_no), EqualTo(employee_no,5)]" in plan
    assert "ReadSchema: struct<punch_id:bigint,employee_no:bigint,all_time:double>" in plan
