"""Loading jobs: typed tables partitioned by week, quarantines, the punch
correction upsert and the incremental worker-week rebill.

Every written table uses dynamic partition overwrite, so rerunning a job (or
resuming it after a stop) rewrites exactly the partitions it produces with
the same content; nothing is appended twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from payweek.functions import money
from payweek.operators import hours as H
from payweek.operators import punches as P
from payweek.operators.partitions import only_partitions, write_partitioned, write_whole
from payweek.operators.pricing import marked_up_rates, rate_entries, timesheet_lines
from payweek.plans.kept_weeks import PUNCH_BUCKETS, UNIT_BUCKETS, KeptWeeks, placed_punches
from payweek.scratch import RunTables
from payweek.session import job_dir, path_exists
from payweek.sources.tables import PayrollTables

INGESTED_PUNCH_COLUMNS = ["punch_id", "period", "work_date", "check_ts", "warehouse_no",
                          "building", "group_name", "employee_no", "agency", "last_name",
                          "first_name", "hours", "src_file", "src_row", "exported_at"]


# ---- punches -------------------------------------------------------------

def ingest_punches(punches: DataFrame, site_map: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed current punches with a valid check time, and the quarantine of
    current punches whose check time is not valid (with reason)."""
    return typed_punches(parsed_punches(punches, site_map))


def parsed_punches(punches: DataFrame, site_map: DataFrame) -> DataFrame:
    """Current punches with their check time and building."""
    return P.with_site(P.with_check_time(P.current_punches(punches)), site_map, ("building",))


def typed_punches(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The two tables of ``ingest_punches`` from parsed punches."""
    good = (parsed.where(F.col("valid"))
            .withColumn("last_name", F.lower("last_name"))
            .withColumn("first_name", F.lower("first_name"))
            .withColumn("hours", F.col("all_time"))
            .select(*INGESTED_PUNCH_COLUMNS))
    bad = (parsed.where(~F.col("valid"))
           .select(*P.PUNCH_COLUMNS, F.lit("bad_time").alias("reason")))
    return good, bad


def run_punch_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load punches into a week-partitioned table plus a quarantine; returns
    the written table."""
    t = PayrollTables(spark, base_dir)
    run = RunTables(spark, "punch-ingest")
    # Both tables come from one pass over the exports.
    good, bad = typed_punches(run.fixed(parsed_punches(t.punches, t.site_map), "parsed"))
    root = job_dir(spark, "punch_ingest", base_dir)
    # Read back in large splits, the rows make few files a week without being shuffled again.
    write_whole(good, os.path.join(root, "punches"), ["period"], dealt=True)
    bad.write.mode("overwrite").parquet(os.path.join(root, "quarantine"))
    run.drop("parsed")
    return spark.read.parquet(os.path.join(root, "punches")).select(*INGESTED_PUNCH_COLUMNS)


# ---- timesheets ------------------------------------------------------------

TIMESHEET_CONTENT = ["building", "agency", "last_name", "first_name", "full_name", "weekly_total"]


def ingest_timesheets(timesheets: DataFrame) -> DataFrame:
    """Timesheet lines with name keys, the weekly split and the first issue:
    no_building, no_total, no_name, or repeated (an earlier row of the same
    workbook with the same content).  Repeated lines are kept, since they are
    billed."""
    lines = timesheet_lines(timesheets)
    # Lines of one workbook with equal content share a window partition; a
    # line repeats when the partition holds a line from an earlier row.
    same_content = Window.partitionBy("src_file", *TIMESHEET_CONTENT)
    issue = (F.when(F.col("building").isNull(), "no_building")
             .when(F.col("weekly_total").isNull(), "no_total")
             .when(F.col("full_key").isNull(), "no_name")
             .when(F.min("src_row").over(same_content) < F.col("src_row"), "repeated"))
    return lines.withColumn("issue", issue).select(
        "line_id", "period", "building", "agency", "last_name", "first_name", "full_name",
        "full_key", "parts_key", "weekly_total", "reg_hours", "ot_hours", "issue",
        "src_file", "src_row")


def run_timesheet_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load timesheets into a week-partitioned table; flagged lines are also
    written to their own report."""
    out = ingest_timesheets(PayrollTables(spark, base_dir).timesheets)
    root = job_dir(spark, "timesheet_ingest", base_dir)
    write_whole(out, os.path.join(root, "timesheets"), ["period"])
    table = spark.read.parquet(os.path.join(root, "timesheets"))
    table.where(F.col("issue").isNotNull()).write.mode("overwrite").parquet(
        os.path.join(root, "flagged"))
    return table.select(*ingest_timesheets_columns())


def ingest_timesheets_columns() -> list[str]:
    return ["line_id", "period", "building", "agency", "last_name", "first_name", "full_name",
            "full_key", "parts_key", "weekly_total", "reg_hours", "ot_hours", "issue",
            "src_file", "src_row"]


# ---- rate card -------------------------------------------------------------

def ingest_rate_card(rate_card: DataFrame) -> DataFrame:
    """Rate entries with name key, parsed pay, derived cent rates and the
    first issue that stops them from pricing (entries are kept either way)."""
    rates = marked_up_rates(rate_entries(rate_card))
    issue = (F.when(~money.currency_parsed(F.col("pay_rate_text")), "bad_pay_text")
             .when(F.col("markup").isNull(), "no_markup")
             .when(F.col("bill_reg").isNull() | F.col("bill_ot").isNull(), "no_bill_rate")
             .when(F.col("full_key").isNull(), "no_name"))
    return rates.select("rate_id", "employee_no", "building", "full_key",
                        F.col("pay").alias("pay_from_text"), "bill_reg_cents",
                        "bill_ot_cents", issue.alias("issue"))


def run_rate_card_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the typed rate table and the quarantine of entries with issues."""
    out = ingest_rate_card(PayrollTables(spark, base_dir).rate_card)
    root = job_dir(spark, "rate_card_ingest", base_dir)
    out.write.mode("overwrite").parquet(os.path.join(root, "rates"))
    table = spark.read.parquet(os.path.join(root, "rates"))
    table.where(F.col("issue").isNotNull()).write.mode("overwrite").parquet(
        os.path.join(root, "quarantine"))
    return table


# ---- punch correction upsert -------------------------------------------------


#: Parts of a bucket that are merged by tasks of their own.
BUCKET_SHARES = 8


def apply_punch_batch(batch: DataFrame, versions_path: str, current_path: str | None = None, buckets: int = PUNCH_BUCKETS) -> None:
    """Merge one batch of punch exports into the version table and, if given,
    the table of current punches.

    Both are cut into hash buckets of punch_id.  Only the buckets of the
    batch's punches are read and rewritten.  Applying a batch twice, in parts,
    or after later ones leaves the same tables."""
    spark = batch.sparkSession
    run = RunTables(spark, "punch-batches")
    share = F.pmod(F.xxhash64("punch_id"), F.lit(buckets * BUCKET_SHARES)).cast("int")
    rows = batch.withColumn("share", share).withColumn("bucket", F.col("share") % buckets)
    if path_exists(spark, versions_path):
        held = spark.read.schema(rows.drop("share").schema).parquet(versions_path)
        rows = rows.unionByName(only_partitions(held, rows.select("bucket")).withColumn("share", share))
    # One shuffle serves all: versions, the current ones among them, and both tables' partitions.
    dealt = rows.repartition("bucket", "share").dropDuplicates(["bucket", "share", "punch_id", "exported_at"])
    newest = F.row_number().over(Window.partitionBy("bucket", "share", "punch_id").orderBy(F.desc("exported_at"))) == 1
    merged = run.fixed(dealt.withColumn("newest", newest).drop("share"), "merged")
    write_partitioned(merged.drop("newest"), versions_path, ["bucket"], dealt=True)
    if current_path:
        current = merged.where("newest").select(*[P.nan_to_null(c).alias(c) if c == "all_time" else c for c in P.PUNCH_COLUMNS], "bucket")
        write_partitioned(current, current_path, ["bucket"], dealt=True)
    run.drop("merged")


def current_from_versions(versions: DataFrame) -> DataFrame:
    """The current table: the latest version of every punch_id."""
    return P.current_punches(versions.select(*P.PUNCH_COLUMNS))


def replaced_records(versions: DataFrame) -> DataFrame:
    """Punch records exported more than once: first and last export and hours
    and the number of distinct exports.  ``versions`` holds each export once."""
    hours = P.nan_to_null("all_time")
    return (versions.groupBy("punch_id").agg(
        F.min("exported_at").alias("first_exported_at"),
        F.max("exported_at").alias("last_exported_at"),
        F.min_by(hours, F.col("exported_at")).alias("first_hours"),
        F.max_by(hours, F.col("exported_at")).alias("last_hours"),
        F.count("exported_at").alias("versions"))
        .where(F.col("versions") >= 2))


def run_punch_correction_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge punch exports into the current table and list replaced records.
    All exports are applied as one batch; any grouping gives the same tables."""
    root = job_dir(spark, "punch_correction_upsert", base_dir)
    versions_path = os.path.join(root, "versions")
    apply_punch_batch(PayrollTables(spark, base_dir).punches, versions_path, os.path.join(root, "current"))
    return replaced_records(spark.read.parquet(versions_path))


# ---- incremental rebill -----------------------------------------------------

WEEK_MEASURES = ["weekly_total", "reg_hours", "ot_hours"]


def week_changes(old_weeks: DataFrame, new_weeks: DataFrame) -> DataFrame:
    """Worker-weeks added, changed or removed between two states."""
    o = old_weeks.select(*H.WORKER_KEY, *[F.col(m).alias(f"o_{m}") for m in WEEK_MEASURES],
                         F.lit(True).alias("_old"))
    n = new_weeks.select(*H.WORKER_KEY, *WEEK_MEASURES, F.lit(True).alias("_new"))
    j = o.join(n, H.WORKER_KEY, "full")
    differs = None
    for m in WEEK_MEASURES:
        d = ~F.col(m).eqNullSafe(F.col(f"o_{m}")) & (
            F.col(m).isNull() | F.col(f"o_{m}").isNull()
            | (F.abs(F.col(m) - F.col(f"o_{m}")) > H.ZERO_TOLERANCE))
        differs = d if differs is None else (differs | d)
    change = (F.when(F.col("_old").isNull(), "added")
              .when(F.col("_new").isNull(), "removed")
              .when(differs, "changed"))
    return (j.withColumn("change", change).where(F.col("change").isNotNull())
            .select(*H.WORKER_KEY, "change", *WEEK_MEASURES))


def apply_exports(punches: DataFrame, site_map: DataFrame, root: str, changes_path: str | None = None,
                  buckets: int = UNIT_BUCKETS, anew: bool = False) -> None:
    """Apply punch exports to the kept worker-weeks under ``root``; only the
    units they touch are read and rewritten.  The worker-weeks that change are
    written to ``changes_path``.  With ``anew`` the tables are replaced whole."""
    run, kept = RunTables(punches.sparkSession, "rebill"), KeptWeeks(root, site_map, buckets)
    places_path = os.path.join(root, "places")
    latest, places = placed_punches(punches, places_path, run, buckets, anew)
    update = kept.prepare(latest, run, anew)
    if changes_path:
        week_changes(update.before, update.weeks).write.mode("overwrite").parquet(changes_path)
    kept.store(update, anew)
    (write_whole if anew else write_partitioned)(places, places_path, ["id_bucket"], dealt=True)
    run.drop("batch", "new-places")


PROGRESS = "through timestamp_ntz, exports long"


def run_incremental_week_rebill(spark: SparkSession, base_dir: str,
                                cutoff: str | None = None) -> DataFrame:
    """Rebill the worker-weeks touched by exports at or after ``cutoff``
    (text such as '2024-06-01 00:00:00'; default: three weeks before the
    Monday of the last export).

    The hours table is kept between runs together with the time of the last
    export in it.  A run applies what has come since.  It only starts anew if
    the table already holds exports from after the cutoff, if old exports have
    been delivered late, or if the last run was stopped halfway."""
    t = PayrollTables(spark, base_dir)
    punches = t.punches
    if cutoff is None:
        monday = F.trunc(F.to_date(F.max("exported_at")), "week")
        cutoff = punches.agg(F.date_format(F.date_sub(monday, 21), "yyyy-MM-dd")).first()[0]
    cutoff = F.lit(str(cutoff)).cast("timestamp_ntz")
    root = job_dir(spark, "incremental_week_rebill", base_dir)
    progress, changes = os.path.join(root, "progress"), os.path.join(root, "changes")
    done = spark.read.schema(PROGRESS).parquet(progress).where(F.col("through") < cutoff).first() if path_exists(spark, progress) else None
    if done and punches.where(F.col("exported_at") <= F.lit(done["through"])).count() != done["exports"]:
        done = None
    # Without progress on record, a run that is stopped from here on makes the next one start anew.
    spark.createDataFrame([], PROGRESS).write.mode("overwrite").parquet(progress)
    earlier = punches.where(F.col("exported_at") < cutoff)
    if done:
        earlier = earlier.where(F.col("exported_at") > F.lit(done["through"]))
    apply_exports(earlier, t.site_map, root, anew=not done)
    apply_exports(punches.where(F.col("exported_at") >= cutoff), t.site_map, root, changes)
    (punches.agg(F.max("exported_at").alias("through"), F.count("*").alias("exports")).where("through is not null")
     .write.mode("overwrite").parquet(progress))
    return spark.read.parquet(changes).select(*H.WORKER_KEY, "change", *WEEK_MEASURES)
