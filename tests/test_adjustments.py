"""The ledger of closes against invoices computed anew at every close."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta

import duckdb
import pandas as pd
import pytest

from payweek import schemas
from payweek.plans.adjustments import close_changes, post_closes, read_ledger, run_invoice_adjustment_ledger
from payweek.plans.west import run_agency_subtotals
from payweek.plans.west_sql import AGENCY_SUBTOTALS_SQL
from tests.conftest import data_dir
from tests.helpers import TABLES, differences


def subtotals_at_every_close(folder: str) -> pd.DataFrame:
    """Ledger rows from one full set of agency subtotals per close."""
    con, before, out = duckdb.connect(), {}, []
    for name in TABLES:
        con.execute(f"CREATE VIEW {name}{'_all' * (name == 'punches')} AS SELECT * FROM '{os.path.join(folder, name)}.parquet'")
    last = con.sql("SELECT max(exported_at)::DATE FROM punches_all").fetchall()[0][0]
    close = date(2023, 12, 27)  # a Wednesday before the first week's close
    while close <= last + timedelta(days=60):
        con.execute(f"CREATE OR REPLACE VIEW punches AS SELECT * FROM punches_all WHERE exported_at < TIMESTAMP '{close}'")
        rows = con.sql(f"SELECT period, agency, reg_hours + ot_hours, payable FROM ({AGENCY_SUBTOTALS_SQL})").fetchall()
        now = {(p, a): (h, pay) for p, a, h, pay in rows if p + timedelta(days=9) <= close}
        for key in now.keys() | before.keys():
            change = [x - y for x, y in zip(now.get(key, (0, 0)), before.get(key, (0, 0)))]
            if max(map(abs, change)) > 1e-6:
                out.append((close, *key, "invoice" if close == key[0] + timedelta(days=9) else "adjustment", *change))
        before, close = now, close + timedelta(days=7)
    return pd.DataFrame(out, columns=["close_date", "period", "agency", "kind", "hours_change", "payable_change"])


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_ledger_equals_invoices_at_every_close(spark, scale):
    found = run_invoice_adjustment_ledger(spark, data_dir(scale)).toPandas()
    assert not differences(found, subtotals_at_every_close(data_dir(scale)))
    sums = found.groupby(["period", "agency"], as_index=False)[["hours_change", "payable_change"]].sum()
    subtotals = run_agency_subtotals(spark, data_dir(scale)).toPandas()
    subtotals = subtotals.assign(hours_change=subtotals.reg_hours + subtotals.ot_hours, payable_change=subtotals.payable)[list(sums.columns)]
    keep = lambda df: df[(df.hours_change.abs() > 1e-6) | (df.payable_change.abs() > 1e-6)]
    assert not differences(keep(sums), keep(subtotals))
    again = run_invoice_adjustment_ledger(spark, data_dir(scale)).toPandas()
    assert not differences(again, found)


def tables(spark, punches):
    """Made-up punches (id, agency, day, hours, exported) of one worker at 10 dollars an hour."""
    rows = [{"punch_id": i, "warehouse_no": "A", "group_name": "g", "employee_no": 7, "agency": agency, "last_name": "l", "first_name": "f",
             "check_time": f"{day} 08:00:00", "all_time": hours, "exported_at": datetime.fromisoformat(at)} for i, agency, day, hours, at in punches]
    card = [{"rate_id": 1, "employee_no": 7, "bill_reg": 10.0, "bill_ot": 15.0, "bonus_reg": 0.0, "bonus_ot": 0.0}]
    return (spark.createDataFrame(rows, schemas.PUNCHES), spark.createDataFrame([("A", "BLD", "west", "a")], schemas.SITE_MAP),
            spark.createDataFrame(card, schemas.RATE_CARD))


def posted(spark, path):
    return sorted((str(x.close_date), x.agency, x.kind, x.hours_change, x.payable_change) for x in read_ledger(spark, path).collect())


def test_closes_are_posted_once_and_late_deliveries_go_on_the_next(spark, tmp_path):
    path = str(tmp_path / "ledger")
    first = [(1, "x", "2024-01-01", 8.0, "2024-01-02"), (2, "x", "2024-01-02", 4.0, "2024-01-09 23:59:59"), (3, "x", "2024-01-03", 1.0, "2024-01-10")]
    post_closes(close_changes(*tables(spark, first)), path, "2024-01-10")
    assert posted(spark, path) == [("2024-01-10", "x", "invoice", 12.0, 120.0)]
    post_closes(close_changes(*tables(spark, first)), path, "2024-01-17")
    once = [("2024-01-10", "x", "invoice", 12.0, 120.0), ("2024-01-17", "x", "adjustment", 1.0, 10.0)]
    assert posted(spark, path) == once
    post_closes(close_changes(*tables(spark, first)), path)
    assert posted(spark, path) == once
    # One punch was exported long ago but delivered now; another moves to agency y.
    more = first + [(4, "x", "2024-01-04", 2.0, "2024-01-05"), (1, "y", "2024-01-01", 8.0, "2024-01-20")]
    post_closes(close_changes(*tables(spark, more)), path)
    assert posted(spark, path) == once + [("2024-01-24", "x", "adjustment", -6.0, -60.0), ("2024-01-24", "y", "adjustment", 8.0, 80.0)]


def test_weeks_that_lose_their_hours_are_credited(spark):
    rows = [(1, "x", "2024-01-01", 8.0, "2024-01-02"), (1, "x", "n/a", 8.0, "2024-02-01"), (2, "x", "2024-01-08", 3.0, "2024-01-09"),
            (2, "x", "2024-01-08", 5.0, "2024-01-10")]
    found = close_changes(*tables(spark, rows)).collect()
    assert sorted((str(x.close_date), x.hours_change) for x in found) == [("2024-01-10", 8.0), ("2024-01-17", 5.0), ("2024-02-07", -8.0)]


def test_no_punches(spark, tmp_path):
    post_closes(close_changes(*tables(spark, [])), str(tmp_path / "none"))
    post_closes(close_changes(*tables(spark, [])), str(tmp_path / "none"))
