"""Billing edge rules on rows built for each case.  Names, badges and rates
below are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from payweek import schemas
from payweek.operators import hours as H
from payweek.plans import  west

MONDAY = dt.date(2024, 6, 10)


def timesheets(spark, rows):
    full = [(i + 1, "wb.xlsx", i + 1, MONDAY, b, a, last, first, name, total, None, None)
            for i, (b, a, last, first, name, total) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.TABLES["timesheets"])


def rate_card(spark, rows):
    # (rate_id, employee_no, full_name, building, pay, pay_text, markup, bill_reg, bill_ot,
    #  bonus_reg, bonus_ot)
    full = [(r, e, n, b, p, t, p, p * 1.5 if p is not None else None, m, br, bo, xr, xo,
             "dept", "pos")
            for r, e, n, b, p, t, m, br, bo, xr, xo in rows]
    df = spark.createDataFrame(
        full, "rate_id long, employee_no long, full_name string, building string, "
              "pay_rate double, pay_rate_text string, updated_rate double, ot_rate double, "
              "markup double, bill_reg double, bill_ot double, bonus_reg double, "
              "bonus_ot double, department string, position string")
    return df.select(*schemas.TABLES["rate_card"].fieldNames())


def test_negative_day_lowers_total_not_regular(spark):
    rows = [(MONDAY + dt.timedelta(days=d), h) for d, h in [(0, 9.0), (1, -3.0), (2, 8.0)]]
    usable = spark.createDataFrame(
        [(MONDAY, 7, "ag", "B1", "g", "lee", "ann", day, h) for day, h in rows],
        "period date, employee_no long, agency string, building string, group_name string, "
        "last_name string, first_name string, work_date date, hours double")
    week = H.west_weekly_hours(usable).first()
    assert week["weekly_total"] == 14.0
    assert week["reg_hours"] == 16.0 and week["ot_hours"] == 1.0


def test_two_buildings_get_two_overtime_allowances(spark):
    days = [MONDAY + dt.timedelta(days=d) for d in range(5)]
    usable = spark.createDataFrame(
        [(MONDAY, 7, "ag", b, "g", "lee", "ann", day, 6.0) for b in ("B1", "B2") for day in days],
        "period date, employee_no long, agency string, building string, group_name string, "
        "last_name string, first_name string, work_date date, hours double")
    weeks = H.west_weekly_hours(usable).toPandas()
    assert len(weeks) == 2 and (weeks["ot_hours"] == 0.0).all()
    assert west.workers_split_across_keys(H.west_weekly_hours(usable)).count() == 1
