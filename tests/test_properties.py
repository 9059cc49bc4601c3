"""Properties of the hours rules: regular hours never exceed 40, regular
plus overtime equals the total when no day is negative, and the weekly
hours do not depend on input order, partitioning, punch splitting, or on
running one week at a time."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from payweek.operators import hours as H
from payweek.plans import west
from payweek.sources.tables import PayrollTables
from tests.conftest import data_dir
from tests.helpers import differences

WEEK = [*H.WORKER_KEY, "weekly_total", "reg_hours", "ot_hours"]


def weeks_of(punches, site_map):
    return west.weekly_hours_from_punches(punches, site_map).select(*WEEK).toPandas()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(spark, request):
    return PayrollTables(spark, data_dir(request.param))


def test_regular_hours_capped_and_split_adds_up(tables):
    weeks = weeks_of(tables.punches, tables.site_map)
    assert (weeks["reg_hours"] <= 40.0 + 1e-9).all()
    assert (weeks["ot_hours"] >= -1e-9).all()
    daily = H.daily_hours(west.P.usable_punches(tables.punches, tables.site_map))
    negative = (daily.where(F.col("hours") < 0).select(*H.WORKER_KEY).distinct().toPandas())
    merged = weeks.merge(negative.assign(_neg=True), on=H.WORKER_KEY, how="left")
    clean = merged[merged["_neg"].isna()]
    gap = (clean["reg_hours"] + clean["ot_hours"] - clean["weekly_total"]).abs()
    assert (gap <= 1e-6).all()


def test_order_and_partitioning_do_not_matter(tables):
    base = weeks_of(tables.punches, tables.site_map)
    shuffled = tables.punches.repartition(7, F.rand(seed=3)).orderBy(F.rand(seed=5))
    assert not differences(weeks_of(shuffled, tables.site_map), base)


def test_splitting_a_punch_keeps_the_week(tables):
    base = weeks_of(tables.punches, tables.site_map)
    # Each current punch becomes two halves under new record ids at the same
    # check-in; NaN and null hours stay whole (half of nothing is nothing).
    from payweek.operators import punches as P
    current = P.current_punches(tables.punches)
    halves = current.withColumn("all_time", F.col("all_time") / 2)
    first = halves.withColumn("punch_id", F.col("punch_id") * 2)
    second = halves.withColumn("punch_id", F.col("punch_id") * 2 + 1)
    split = first.unionByName(second).select(*P.PUNCH_COLUMNS)
    assert not differences(weeks_of(split, tables.site_map), base, rel=1e-9)


def test_one_week_at_a_time_equals_all_weeks(tables):
    base = weeks_of(tables.punches, tables.site_map)
    from payweek.operators import punches as P
    parsed = P.with_check_time(tables.punches)
    periods = [r["period"] for r in parsed.select("period").distinct().collect()
               if r["period"] is not None]
    week = sorted(periods)[len(periods) // 2]
    # Current versions are decided over all exports, then one week is billed.
    current = P.with_check_time(P.current_punches(tables.punches))
    one = current.where(F.col("period") == week).select(*P.PUNCH_COLUMNS)
    got = weeks_of(one, tables.site_map)
    want = base[base["period"] == week].reset_index(drop=True)
    assert not differences(got, want)
