"""Tables that change between runs: files that arrive late, records that move
to another week, and batches that hold part of a day.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from payweek import schemas
from payweek.functions.clock import parse_check_time
from payweek.functions.money import parse_currency
from payweek.operators import punches as P
from payweek.operators.partitions import filled
from payweek.plans import ingest, west
from payweek.plans.kept_weeks import placed_punches
from payweek.scratch import RunTables
from payweek.session import job_dir
from payweek.sources.tables import PayrollTables
from payweek.streaming import punches as streams
from pyspark.sql import functions as F

SITE = [("W1", "BLD-W01", "west", "one")]


def punch(number: int, checked: str, hours: float, exported: str) -> tuple:
    return (number, "f", number, "W1", "team", 7, "Acme", "Lee", "Ann", checked, hours, dt.datetime.fromisoformat(exported))


def write(spark, folder, name: str, rows: list[tuple], table: str = "punches") -> None:
    """A table stored as a folder of part files."""
    frame = spark.createDataFrame(rows, schemas.TABLES[table]) if rows else spark.createDataFrame([], schemas.TABLES[table])
    frame.repartition(2).write.mode("overwrite").parquet(os.path.join(str(folder), name))


@pytest.fixture
def folder(spark, tmp_path):
    write(spark, tmp_path, "site_map.parquet", SITE, "site_map")
    return tmp_path


JUNE, JANUARY = punch(1, "2024-06-03 08:00:00", 9.0, "2024-06-04"), punch(2, "2024-01-02 08:00:00", 8.0, "2024-01-03")


def test_dedup_passes_old_exports_that_arrive_late(spark, folder):
    write(spark, folder, "punches-1.parquet", [JUNE, JUNE])
    assert streams.run_punch_stream_dedup(spark, str(folder)).count() == 1
    write(spark, folder, "punches-2.parquet", [JANUARY, JUNE])
    assert sorted(x.punch_id for x in streams.run_punch_stream_dedup(spark, str(folder)).collect()) == [1, 2]


def test_late_punches_are_set_aside_and_others_reach_the_hours(spark, folder):
    write(spark, folder, "punches.parquet", [JUNE, punch(3, "2024-01-02 08:00:00", 8.0, "2024-06-03"), punch(4, "bad", 1.0, "2024-06-03")])
    late = streams.run_punch_stream_late_quarantine(spark, str(folder)).collect()
    assert [(x.punch_id, x.lag_days) for x in late] == [(3, 153)]
    root = job_dir(spark, "punch_stream_late_quarantine", str(folder))
    hours = filled(spark.read.parquet(os.path.join(root, "hours", "weekly_hours"))).collect()
    assert [(x.period, x.weekly_total) for x in hours] == [(dt.date(2024, 6, 3), 9.0)]


def test_weekly_stream_drops_emptied_weeks_and_survives_batches_without_alerts(spark, folder):
    write(spark, folder, "punches-1.parquet", [JUNE])
    assert streams.run_punch_stream_overtime_alerts(spark, str(folder)).count() == 0
    moved = punch(1, "2024-06-10 08:00:00", 9.0, "2024-06-12")
    more = [punch(10 + i, f"2024-06-1{i} 08:00:00", 8.0, "2024-06-20") for i in range(1, 5)]
    write(spark, folder, "punches-2.parquet", [moved, *more])
    found = streams.run_punch_stream_weekly_hours(spark, str(folder)).collect()
    assert [(x.period, x.weekly_total, x.reg_hours) for x in found] == [(dt.date(2024, 6, 10), 41.0, 40.0)]
    assert streams.run_punch_stream_overtime_alerts(spark, str(folder)).count() == 1


def test_loaded_tables_lose_emptied_weeks(spark, folder):
    write(spark, folder, "punches.parquet", [JUNE])
    assert ingest.run_punch_ingest(spark, str(folder)).count() == 1
    write(spark, folder, "punches.parquet", [JUNE, punch(1, "2024-06-10 08:00:00", 9.0, "2024-06-12")])
    assert [x.period for x in ingest.run_punch_ingest(spark, str(folder)).collect()] == [dt.date(2024, 6, 10)]


def test_rebill_removes_a_week_that_lost_its_only_punch(spark, folder):
    write(spark, folder, "punches.parquet", [JUNE, punch(1, "2024-06-10 08:00:00", 9.0, "2024-06-12")])
    changes = ingest.run_incremental_week_rebill(spark, str(folder), "2024-06-10 00:00:00").collect()
    assert sorted((x.period.day, x.change) for x in changes) == [(3, "removed"), (10, "added")]
    table = spark.read.parquet(os.path.join(job_dir(spark, "incremental_week_rebill", str(folder)), "weekly_hours"))
    assert [x.period.day for x in filled(table).collect()] == [10]


def break_files(root: str, partition: str) -> int:
    """Make the files of a partition unreadable."""
    files = glob.glob(os.path.join(root, "**", partition, "**", "*.parquet"), recursive=True)
    for path in files:
        with open(path, "wb") as file:
            file.write(b"not a table")
    return len(files)


def test_rebill_opens_only_the_weeks_that_change(spark, folder):
    write(spark, folder, "punches.parquet", [JUNE, JANUARY])
    ingest.run_incremental_week_rebill(spark, str(folder), "2024-06-04 00:00:00")
    root = job_dir(spark, "incremental_week_rebill", str(folder))
    assert break_files(root, "period=2024-01-01") == 2
    write(spark, folder, "punches.parquet", [JUNE, JANUARY, punch(1, "2024-06-03 08:00:00", 5.0, "2024-06-08"), punch(1, "2024-06-11 08:00:00", 7.0, "2024-06-12")])
    changes = ingest.run_incremental_week_rebill(spark, str(folder), "2024-06-10 00:00:00").collect()
    assert sorted((x.period.day, x.change, x.weekly_total) for x in changes) == [(3, "removed", None), (10, "added", 7.0)]
    # An old export that is delivered late is not in the kept table, so the next run starts anew.
    write(spark, folder, "punches.parquet", [JUNE, JANUARY, punch(3, "2024-01-03 08:00:00", 1.0, "2024-01-04"), punch(4, "2024-06-20 08:00:00", 2.0, "2024-06-20")])
    changes = ingest.run_incremental_week_rebill(spark, str(folder), "2024-06-15 00:00:00").collect()
    assert [(x.period.day, x.change) for x in changes] == [(17, "added")]
    hours = filled(spark.read.parquet(os.path.join(root, "weekly_hours"))).collect()
    assert sorted((x.period.month, x.period.day, x.weekly_total) for x in hours) == [(1, 1, 9.0), (6, 3, 9.0), (6, 17, 2.0)]


def test_upsert_opens_only_the_buckets_that_change(spark, tmp_path):
    versions, current = str(tmp_path / "versions"), str(tmp_path / "current")
    frame = lambda rows: spark.createDataFrame(rows, schemas.TABLES["punches"])
    ingest.apply_punch_batch(frame([JUNE, JANUARY]), versions, current)
    schema = spark.read.parquet(current).schema
    other = spark.read.parquet(current).where("punch_id = 2").first().bucket
    assert break_files(versions, f"bucket={other}") == break_files(current, f"bucket={other}") == 1
    ingest.apply_punch_batch(frame([punch(1, "2024-06-03 08:00:00", 5.0, "2024-06-08"), JUNE]), versions, current)
    assert [x.all_time for x in spark.read.schema(schema).parquet(current).where(f"bucket != {other}").collect()] == [5.0]


def test_an_export_day_can_arrive_in_parts(spark, tmp_path):
    path = str(tmp_path / "versions")
    for rows in ([JUNE], [punch(5, "2024-06-03 09:00:00", 2.0, "2024-06-04T10:00:00")], [JUNE]):
        ingest.apply_punch_batch(spark.createDataFrame(rows, schemas.TABLES["punches"]), path)
    assert sorted(x.punch_id for x in spark.read.parquet(path).collect()) == [1, 5]


def test_west_invoice_job_reports_dropped_punches(spark, folder):
    write(spark, folder, "punches.parquet", [JUNE, punch(4, "bad", 1.0, "2024-06-03")])
    write(spark, folder, "rate_card.parquet", [], "rate_card")
    west.run_west_daily_invoice(spark, str(folder))
    root = job_dir(spark, "west_invoice", str(folder))
    assert [(x.punch_id, x.reason) for x in spark.read.parquet(os.path.join(root, "dropped_punches")).collect()] == [(4, "bad_time")]
    assert spark.read.option("header", "true").csv(os.path.join(root, "reports")).count() == 3


def test_white_space_and_leap_seconds(spark):
    times = spark.createDataFrame([("\t2024-06-03 08:59:59\n",), ("2024-06-03 08:59:60",)], "t string")
    assert [x[0] and x[0].second for x in times.select(parse_check_time(F.col("t"))).collect()] == [59, None]
    assert spark.range(1).select(parse_currency(F.lit("\t$17.5 "))).first()[0] == 17.5


def test_streams_keep_no_records_in_executor_memory(spark, folder):
    """Hours and quarantine keep what they have seen in tables, not in a state store."""
    write(spark, folder, "punches-1.parquet", [JUNE, JUNE, punch(3, "2024-01-02 08:00:00", 8.0, "2024-06-03")])
    for job, run in (("punch_stream_weekly_hours", streams.run_punch_stream_overtime_alerts), ("punch_stream_late_quarantine", streams.run_punch_stream_late_quarantine)):
        run(spark, str(folder))
        assert not glob.glob(os.path.join(job_dir(spark, job, str(folder)), "**", "state"), recursive=True)
    # A late export that comes again in another file is still listed once.
    write(spark, folder, "punches-2.parquet", [punch(3, "2024-01-02 08:00:00", 8.0, "2024-06-03")])
    assert streams.run_punch_stream_late_quarantine(spark, str(folder)).count() == 1


def test_exports_are_dealt_once_and_never_sorted_before(spark):
    """Picking current punches must not sort whole input splits in memory."""
    frame = spark.createDataFrame([JUNE], schemas.TABLES["punches"])
    plan = P.current_punches(frame)._jdf.queryExecution().sparkPlan().toString()
    assert "REPARTITION_BY_COL" in plan and plan.index("SortAggregate" if "SortAggregate" in plan else "Aggregate") < plan.index("REPARTITION_BY_COL")


def dealt_columns(frame) -> set[str]:
    """Columns that a plan shuffles to bring the exports of a record together."""
    nodes = [frame._jdf.queryExecution().optimizedPlan()]
    for node in nodes:
        if node.nodeName() == "RepartitionByExpression":
            return {node.output().apply(i).name() for i in range(node.output().size())}
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return set()


def test_unbillable_punches_shuffle_only_what_they_list(spark, folder):
    write(spark, folder, "punches.parquet", [JUNE, punch(4, "bad", 1.0, "2024-06-03")])
    found = west.run_unbillable_punches(spark, str(folder))
    assert dealt_columns(found) == {"punch_id", "exported_at", "reason", "src_file", "src_row", "all_time"}
    assert [(x.punch_id, x.reason, x.all_time) for x in found.collect()] == [(4, "bad_time", 1.0)]


def test_loaded_punches_are_not_shuffled_again_to_be_written(spark, folder, monkeypatch):
    write(spark, folder, "punches.parquet", [JUNE, JANUARY])
    ways = []
    store = ingest.write_whole
    monkeypatch.setattr(ingest, "write_whole", lambda df, path, by, dealt=False: (ways.append((dealt, "Exchange" in df._jdf.queryExecution().executedPlan().toString())), store(df, path, by, dealt)))
    assert ingest.run_punch_ingest(spark, str(folder)).count() == 2
    assert ways == [(True, False)]


def test_replaced_records_are_grouped_in_one_shuffle(spark):
    versions = spark.createDataFrame([JUNE, punch(1, "2024-06-03 08:00:00", 5.0, "2024-06-08"), JANUARY], schemas.TABLES["punches"])
    replaced = ingest.replaced_records(versions)
    assert replaced._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert [(x.punch_id, x.first_hours, x.last_hours, x.versions) for x in replaced.collect()] == [(1, 9.0, 5.0, 2)]


def test_a_first_batch_is_indexed_without_another_shuffle(spark, tmp_path):
    frame = spark.createDataFrame([JUNE, JANUARY], schemas.TABLES["punches"])
    latest, places = placed_punches(frame, str(tmp_path / "places"), RunTables(spark, "first-batch"), 8)
    assert "Exchange" not in places._jdf.queryExecution().executedPlan().toString()
    assert sorted(x.punch_id for x in places.collect()) == sorted(x.punch_id for x in latest.collect()) == [1, 2]


def test_late_exports_are_told_apart_in_one_pass(spark, folder):
    """Each late export has a row of its own, and the punch keeps its newest export that came in time."""
    late = [punch(1, "2024-06-03 08:00:00", hours, exported) for hours, exported in ((float("nan"), "2024-07-01"), (6.0, "2024-07-02"), (6.0, "2024-07-02"))]
    reads = spark.sparkContext.accumulator(0)
    rows = spark.sparkContext.parallelize([JUNE, *late], 1).map(lambda row: reads.add(1) or row)
    root = str(folder / "quarantine")
    streams.LateQuarantineSink(root, PayrollTables(spark, str(folder)).site_map, 14)(spark.createDataFrame(rows, schemas.TABLES["punches"]), 0)
    assert reads.value == 4
    found = spark.read.parquet(os.path.join(root, "late")).collect()
    assert sorted((x.exported_at.day, x.lag_days, str(x.all_time)) for x in found) == [(1, 28, "nan"), (2, 29, "6.0")]
    hours = spark.read.parquet(os.path.join(root, "hours", "weekly_hours"))
    assert [x.weekly_total for x in filled(hours).collect()] == [9.0]
