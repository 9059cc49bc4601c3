"""Jobs whose result is checked by a law instead of a SQL statement:
incremental rebill equals a full recompute, the upsert gives one table for
any batch order or repeat, streams give the batch result across restarts,
exports hold every report line in order, and estimates stay in bounds."""

from __future__ import annotations

import csv
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from payweek.operators import hours as H
from payweek.operators import punches as P
from payweek.operators.partitions import filled
from payweek.plans import  ingest, insights, west
from payweek.session import job_dir
from payweek.sources.tables import PayrollTables
from payweek.streaming import punches as punch_streams
from payweek.streaming import timesheets as timesheet_streams
from tests.conftest import data_dir
from tests.helpers import differences

WEEK_COLUMNS = [*H.WORKER_KEY, "weekly_total", "reg_hours", "ot_hours"]


def export_days(punches):
    days = punches.select(F.to_date("exported_at").alias("d")).distinct().collect()
    return sorted(r["d"] for r in days)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_incremental_rebill_equals_full_recompute(spark, tables):
    base = data_dir(tables)
    days = export_days(PayrollTables(spark, base).punches)
    cutoff = f"{days[len(days) // 2]} 00:00:00"
    changes = ingest.run_incremental_week_rebill(spark, base, cutoff).toPandas()
    assert set(changes["change"]) <= {"added", "changed", "removed"}
    table_path = os.path.join(job_dir(spark, "incremental_week_rebill", base), "weekly_hours")
    full = west.run_west_weekly_hours(spark, base).select(*WEEK_COLUMNS).toPandas()
    updated = filled(spark.read.parquet(table_path)).select(*WEEK_COLUMNS).toPandas()
    assert not differences(updated, full)
    # A run with another cutoff in between leaves nothing of its own behind.
    ingest.run_incremental_week_rebill(spark, base, f"{days[len(days) // 4]} 00:00:00")
    # A rerun (as after a stop) leaves the same table and reports the same changes.
    again = ingest.run_incremental_week_rebill(spark, base, cutoff).toPandas()
    assert not differences(again, changes)
    assert not differences(spark.read.parquet(table_path).select(*WEEK_COLUMNS).toPandas(), full)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_ingest_reruns_leave_the_same_tables(spark, tables):
    base = data_dir(tables)
    for job in (ingest.run_punch_ingest, ingest.run_timesheet_ingest, ingest.run_rate_card_ingest,
                ingest.run_punch_correction_upsert):
        first = job(spark, base).toPandas()
        again = job(spark, base).toPandas()
        assert not differences(again, first)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_upsert_is_the_same_for_any_batch_order(spark, tables, tmp_path):
    base = data_dir(tables)
    punches = PayrollTables(spark, base).punches
    days = export_days(punches)
    groups = [days[i::3] for i in range(3)]
    expected = P.current_punches(punches).toPandas()
    replaced = None
    for order in ([2, 0, 1, 0], [0, 1, 2]):
        path = str(tmp_path / "versions-{}".format("".join(map(str, order))))
        for g in order:
            batch = punches.where(F.to_date("exported_at").isin(groups[g]))
            ingest.apply_punch_batch(batch, path)
        versions = spark.read.parquet(path)
        current = ingest.current_from_versions(versions).toPandas()
        assert not differences(current, expected)
        listing = ingest.replaced_records(versions).toPandas()
        if replaced is not None:
            assert not differences(listing, replaced)
        replaced = listing


def split_by_export_day(spark, base, out_dir, files=6, name="punches"):
    """Write the table as a few files of consecutive export days, as
    exports arrive over time."""
    schema = pq.read_schema(os.path.join(base, f"{name}.parquet"))
    df = PayrollTables(spark, base).punches.toPandas()
    days = sorted(df["exported_at"].dt.date.unique())
    paths = []
    for i in range(files):
        chosen = set(days[i * len(days) // files:(i + 1) * len(days) // files])
        part = df[df["exported_at"].dt.date.isin(chosen)]
        path = os.path.join(out_dir, f"{name}_{i:04d}.parquet")
        pq.write_table(pa.Table.from_pandas(part, schema=schema, preserve_index=False), path)
        paths.append(path)
    return paths


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_weekly_hours_stream_survives_restart(spark, tables, tmp_path):
    base = data_dir(tables)
    staged = tmp_path / "staged"
    inbox = tmp_path / "inbox"
    staged.mkdir()
    inbox.mkdir()
    files = split_by_export_day(spark, base, str(staged))
    site_map = PayrollTables(spark, base).site_map
    root = str(tmp_path / "state")
    half = len(files) // 2
    for start, stop in ((0, half), (half, len(files))):
        for f in files[start:stop]:
            os.link(f, inbox / os.path.basename(f))
        stream = punch_streams.read_table_stream(spark, str(inbox), "punches",
                                                 max_files_per_trigger=1)
        # Another bucket count on the odd set: the result must not depend on it.
        buckets = 3 if tables == "odd" else punch_streams.UNIT_BUCKETS
        punch_streams.run_weekly_hours_stream(spark, stream, site_map, root, buckets)
    got = filled(spark.read.parquet(os.path.join(root, "weekly_hours"))).select(*WEEK_COLUMNS).toPandas()
    want = west.run_west_weekly_hours(spark, base).select(*WEEK_COLUMNS).toPandas()
    assert not differences(got, want)
    alerts = spark.read.parquet(os.path.join(root, "alerts")).toPandas()
    assert not alerts.duplicated(subset=H.WORKER_KEY).any()
    assert (alerts["reg_hours"] >= 40.0).all()


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_timesheet_stream_counts_each_workbook_once(spark, tables):
    base = data_dir(tables)
    first = timesheet_streams.run_timesheet_stream_agency_totals(spark, base).toPandas()
    second = timesheet_streams.run_timesheet_stream_agency_totals(spark, base).toPandas()
    assert not differences(second, first)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_approx_distinct_workers_within_bounds(spark, tables):
    base = data_dir(tables)
    est = insights.run_approx_distinct_workers(spark, base).toPandas()
    parsed = P.with_check_time(P.current_punches(PayrollTables(spark, base).punches))
    exact = (parsed.where(F.col("valid") & F.col("agency").isNotNull())
             .groupBy("period", "agency")
             .agg(F.countDistinct("employee_no").alias("exact")).toPandas())
    both = est.merge(exact, on=["period", "agency"], how="outer")
    assert both["workers"].notna().all() and both["exact"].notna().all()
    err = (both["workers"] - both["exact"]).abs()
    ok = (err <= 0.05 * both["exact"]) | ((both["exact"] < 40) & (err <= 2))
    assert ok.all()


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_approx_quantiles_rank_within_one_percent(spark, tables):
    base = data_dir(tables)
    est = insights.run_approx_weekly_hours_quantiles(spark, base).toPandas()
    weeks = west.run_west_weekly_hours(spark, base).select("building", "weekly_total").toPandas()
    assert len(est) == weeks["building"].nunique(dropna=False)
    for _, row in est.iterrows():
        if row["building"] is None:
            vals = weeks[weeks["building"].isna()]["weekly_total"]
        else:
            vals = weeks[weeks["building"] == row["building"]]["weekly_total"]
        assert row["rows"] == len(vals)
        for col, target in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            below = (vals < row[col]).mean()
            at_or_below = (vals <= row[col]).mean()
            assert below - 0.01 <= target <= at_or_below + 0.01
