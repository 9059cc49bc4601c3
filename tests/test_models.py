"""Jobs without a SQL statement of their result: identity clusters against a
union-find, the forecast against its quality law, and the anomaly flags on
rows built for each signal."""

from __future__ import annotations

import datetime as dt
import math
from itertools import groupby

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F
from payweek.operators.pricing import join_rates_by_name, join_rates_by_name_parts, timesheet_lines
from payweek.plans import forecast, identity
from payweek.plans import west
from payweek.sources.tables import PayrollTables
from tests.conftest import data_dir


def union_find_clusters(base: str) -> pd.DataFrame:
    links = duckdb.sql(f"""
        SELECT employee_no AS b, replace(lower(first_name || last_name), ' ', '') AS n
        FROM read_parquet('{base}/punches.parquet')
        UNION SELECT employee_no, replace(lower(full_name), ' ', '')
        FROM read_parquet('{base}/rate_card.parquet')""").df()
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for b, n in zip(links["b"], links["n"]):
        badge = None if pd.isna(b) else ("badge", str(int(b)))
        name = None if n is None or (isinstance(n, float) and math.isnan(n)) else ("name", n)
        for node in (badge, name):
            if node:
                find(node)
        if badge and name and find(badge) != find(name):
            parent[find(badge)] = find(name)
    smallest: dict = {}
    for node in list(parent):
        if node[0] == "badge":
            root = find(node)
            smallest[root] = min(smallest.get(root, int(node[1])), int(node[1]))
    rows = [(k, v, smallest.get(find((k, v)))) for k, v in parent]
    return pd.DataFrame(rows, columns=["kind", "node", "cluster"])


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_identity_clusters_match_union_find(spark, tables):
    base = data_dir(tables)
    got = identity.run_worker_identity_clusters(spark, base).toPandas()
    want = union_find_clusters(base)
    got = got.sort_values(["kind", "node"]).reset_index(drop=True)
    want = want.sort_values(["kind", "node"]).reset_index(drop=True)
    assert list(got["node"]) == list(want["node"])
    assert list(got["kind"]) == list(want["kind"])
    assert [None if pd.isna(x) else int(x) for x in got["cluster"]] == \
        [None if pd.isna(x) else int(x) for x in want["cluster"]]


def test_components_join_long_chains(spark):
    # A path 1-2-3-...-40 and a separate pair: two components.
    from payweek.operators.graph import connected_components
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 101)]
    df = spark.createDataFrame(edges, "u long, v long")
    got = {r["node"]: r["label"] for r in connected_components(df).collect()}
    assert all(got[i] == 1 for i in range(1, 41))
    assert got[100] == got[101] == 100


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
def test_forecast_beats_last_week(spark, tables):
    base = data_dir(tables)
    t = PayrollTables(spark, base)
    hours = forecast.building_week_hours(west.weekly_hours_from_punches(t.punches, t.site_map),
                                         timesheet_lines(t.timesheets))
    span = hours.agg({"period": "min"}).first()[0], hours.agg({"period": "max"}).first()[0]
    series = forecast.calendar_series(hours, {"lo": span[0], "hi": span[1]}).toPandas()
    got = forecast.weekly_hours_forecast(hours).toPandas()
    assert (got["forecast_hours"] >= 0).all()
    series["key"] = series["building"].fillna("\0")
    got["key"] = got["building"].fillna("\0")
    series = series.sort_values(["key", "period"])
    series["previous"] = series.groupby("key")["hours"].shift(1).fillna(0.0)
    both = got.merge(series, on=["key", "period"])
    assert len(both) == len(got) == 4 * series["key"].nunique()
    assert (both["actual_hours"] - both["hours"]).abs().max() < 1e-9
    mae = (both["forecast_hours"] - both["actual_hours"]).abs().mean()
    naive = (both["previous"] - both["actual_hours"]).abs().mean()
    assert mae <= naive + 1e-9


def test_lines_without_a_name_are_spread_over_tasks(spark):
    """Half of the made-up lines lack a name, and so do two rate entries."""
    lines = spark.range(4000).selectExpr("id AS line_id", "'B' AS building", "if(id % 2 = 0, null, concat('n', id % 50)) AS full_key")
    lines = lines.withColumn("parts_key", F.col("full_key"))
    rates = spark.createDataFrame([(1, None, "B"), (2, None, "B"), (3, "n1", "B"), (4, None, None), (5, "n1", "C")],
                                  "rate_id long, full_key string, building string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for join, nameless, named in ((join_rates_by_name, 2, 1), (join_rates_by_name_parts, 3, 2)):
            rows = join(lines, rates, []).withColumn("task", F.spark_partition_id()).collect()
            blank = [x for x in rows if x.full_key is None]
            assert len(blank) == 2000 * nameless and len({x.line_id for x in blank}) == 2000
            assert sum(x.full_key == "n1" for x in rows) == 80 * named and len(rows) == 2000 * nameless + 80 * named + 1920
            assert len({x.task for x in blank}) == 8
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_lines_of_one_name_are_joined_one_after_the_other(spark):
    """Made-up lines of 25 names in turn; each name has at most eight runs, in several tasks."""
    lines = spark.range(4000).selectExpr("id AS line_id", "'B' AS building", "concat('n', id % 25) AS full_key", "concat('n', id % 25) AS parts_key")
    rates = spark.createDataFrame([(1, "n1", "B"), (2, "n1", "B"), (3, "n2", "B")], "rate_id long, full_key string, building string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for join in (join_rates_by_name, join_rates_by_name_parts):
            rows = join(lines, rates, []).select("full_key", F.spark_partition_id().alias("task")).collect()
            assert len(rows) == 4000 + 160
            assert len(list(groupby(rows, lambda x: x.full_key))) <= 25 * 8
            assert len({x.task for x in rows if x.full_key == "n1"}) > 1
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
