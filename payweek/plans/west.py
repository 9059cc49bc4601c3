"""West sites: time-clock punches to worker-week hours and the badge-priced
invoice with daily, seventh-day and weekly overtime and agency subtotals."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from payweek.functions import money
from payweek.operators import hours as H
from payweek.operators import punches as P
from payweek.operators.pricing import PRICE_RATE_COLS, join_rates_by_employee, price_hours
from payweek.operators.reports import assemble_report, subtotal_rows, total_rows
from payweek.operators.report_files import write_report_files
from payweek.schemas import WEST_HEADERS
from payweek.scratch import RunTables
from payweek.session import job_dir
from payweek.sources.tables import PayrollTables

WEST_MEASURES = {m: None for m in
                 ["weekly_total", "reg_hours", "ot_hours", "salary", "bonus", "payable"]}

WEST_COLUMNS = ["period", "line_no", "row_kind", "building", "department", "agency",
                "last_name", "first_name", "position", "employee_no", "group_name",
                "rate_id", "weekly_total", "reg_hours", "ot_hours", "updated_rate",
                "ot_rate", "markup", "salary", "bonus", "payable"]

WEST_TIES = ["building", "group_name", "employee_no", "last_name", "first_name", "rate_id"]


# ---- DataFrame transforms ------------------------------------------------

def weekly_hours_from_punches(punches: DataFrame, site_map: DataFrame,
                              latest: bool = True) -> DataFrame:
    """Raw punch exports -> west worker-weeks (zero weeks dropped)."""
    return H.west_weekly_hours(P.usable_punches(punches, site_map, latest=latest))


def unbillable_punches(current: DataFrame) -> DataFrame:
    """Punches of ``current_by_use`` that can reach no worker-week."""
    return current.where(F.col("reason").isNotNull()).select("punch_id", "src_file", "src_row", "reason", "all_time")


def west_details(weeks: DataFrame, rate_card: DataFrame) -> DataFrame:
    """Worker-weeks joined to their badge's rate entries and priced.

    The displayed OT rate is derived from the updated base rate; salary is
    priced from the original pay rate, as the billing sheets do."""
    joined = join_rates_by_employee(weeks, rate_card, PRICE_RATE_COLS)
    priced = price_hours(joined)
    return priced.select(
        *H.WORKER_KEY, F.col("r_rate_id").alias("rate_id"),
        F.col("r_department").alias("department"), F.col("r_position").alias("position"),
        "weekly_total", "reg_hours", "ot_hours",
        F.col("r_updated_rate").alias("updated_rate"),
        money.overtime_rate(F.col("r_updated_rate")).alias("ot_rate"),
        F.col("r_markup").alias("markup"),
        F.col("r_bill_reg").alias("bill_reg"), F.col("r_bill_ot").alias("bill_ot"),
        F.col("r_bonus_reg").alias("bonus_reg"), F.col("r_bonus_ot").alias("bonus_ot"),
        "salary", "bonus", "payable")


def west_invoice(details: DataFrame) -> DataFrame:
    """One report per period over all west buildings: details, a subtotal per
    non-null agency and a total of the subtotals, numbered in report order."""
    return assemble_report(details, ["period"], "agency", WEST_MEASURES,
                           WEST_TIES, WEST_COLUMNS)


def agency_subtotals(details: DataFrame) -> DataFrame:
    """Per period and non-null agency (exact text) the summed measures of the
    priced details, counted once per joined rate entry."""
    return subtotal_rows(details, ["period"], "agency", WEST_MEASURES).drop("row_kind")


def grand_total(subtotals: DataFrame) -> DataFrame:
    """Per period, the sum of that period's agency subtotal rows."""
    return total_rows(subtotals, ["period"], "agency", WEST_MEASURES).drop("row_kind")


def seventh_day_workers(split: DataFrame) -> DataFrame:
    """Worker-weeks with a seventh straight worked day, its date and hours."""
    return (split.where(F.col("streak") == 7)
            .select(*H.WORKER_KEY, F.col("work_date").alias("seventh_day_date"),
                    F.col("hours").alias("seventh_day_hours")))


def negative_hour_weeks(split: DataFrame) -> DataFrame:
    """Worker-weeks whose reg + OT differ from the weekly total (by more than
    1e-9), with the gap and the number of negative days."""
    weeks = H.weekly_hours(split, negative_days=F.count_if(F.col("hours") < 0))
    gap = F.col("weekly_total") - (F.col("reg_hours") + F.col("ot_hours"))
    return (weeks.withColumn("gap", gap).where(F.abs("gap") > H.ZERO_TOLERANCE)
            .select(*H.WORKER_KEY, "weekly_total", "gap", "negative_days"))


def zero_weeks_dropped(daily: DataFrame) -> DataFrame:
    """Worker-weeks netting to zero (within 1e-9), which the invoice leaves
    out, with the punches behind them and their gross hours."""
    agg = daily.groupBy(*H.WORKER_KEY).agg(
        F.sum("hours").alias("weekly_total"),
        F.sum("records").alias("records"),
        F.sum(F.abs("hours")).alias("gross_hours"))
    return (agg.where(F.abs("weekly_total") <= H.ZERO_TOLERANCE)
            .select(*H.WORKER_KEY, F.col("records").cast("long"), "gross_hours"))


def workers_split_across_keys(weeks: DataFrame) -> DataFrame:
    """Badges whose week falls under several worker keys (another building,
    group, agency or name spelling) and so get separate overtime allowances;
    pooled_ot is the overtime of the pooled total under the weekly rule."""
    agg = weeks.groupBy("period", "employee_no").agg(
        F.count(F.lit(1)).alias("keys"),
        F.sum("weekly_total").alias("weekly_total"),
        F.sum("reg_hours").alias("reg_hours"),
        F.sum("ot_hours").alias("ot_hours"))
    return (agg.where(F.col("keys") >= 2)
            .withColumn("pooled_ot", F.greatest(F.col("weekly_total") - 40.0, F.lit(0.0))))


# ---- jobs over a folder of tables ----------------------------------------

def run_current_punches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest export of every punch record."""
    return P.current_punches(PayrollTables(spark, base_dir).punches)


def run_parse_check_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed check-in time, work date and week of every current punch."""
    cur = P.with_check_time(P.current_punches(PayrollTables(spark, base_dir).punches, columns=["check_time"]))
    return cur.select("punch_id", "check_ts", "work_date", "period", "valid")


def run_site_code_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Building and region of every current punch's warehouse code."""
    t = PayrollTables(spark, base_dir)
    cur = P.current_punches(t.punches, columns=["warehouse_no"]).select("punch_id", "warehouse_no")
    return P.with_site(cur, t.site_map).select("punch_id", "warehouse_no", "building", "region")


def run_unbillable_punches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current punches that can reach no worker-week, with the first reason."""
    t = PayrollTables(spark, base_dir)
    return unbillable_punches(P.current_by_use(t.punches, t.site_map, usable=[]))


def _daily(spark: SparkSession, base_dir: str) -> DataFrame:
    t = PayrollTables(spark, base_dir)
    return H.daily_hours(P.usable_punches(t.punches, t.site_map))


def run_daily_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable punch hours per worker key and work date."""
    return _daily(spark, base_dir)


def run_hours_by_day_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each worker-week as Monday..Sunday hours and a weekly total."""
    return H.hours_by_day_pivot(_daily(spark, base_dir))


def run_consecutive_day_streak(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each day's place in its worker's run of straight worked days."""
    return H.consecutive_day_streak(_daily(spark, base_dir)).drop("records")


def _split(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.daily_overtime_split(H.consecutive_day_streak(_daily(spark, base_dir)))


def run_daily_overtime_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each worked day's regular and overtime hours."""
    return _split(spark, base_dir).select(*H.WORKER_KEY, "work_date", "streak", "reg", "ot")


def run_west_weekly_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """West worker-weeks with weekly total, regular and overtime hours."""
    t = PayrollTables(spark, base_dir)
    return weekly_hours_from_punches(t.punches, t.site_map)


def run_join_rates_by_employee(spark: SparkSession, base_dir: str) -> DataFrame:
    """Worker-weeks with the rate entries of their badge number."""
    t = PayrollTables(spark, base_dir)
    weeks = weekly_hours_from_punches(t.punches, t.site_map)
    joined = join_rates_by_employee(weeks, t.rate_card, [])
    return joined.select(*H.WORKER_KEY, F.col("r_rate_id").alias("rate_id"))


def west_details_from(spark: SparkSession, base_dir: str) -> DataFrame:
    """Priced west details of a folder of tables."""
    t = PayrollTables(spark, base_dir)
    return west_details(weekly_hours_from_punches(t.punches, t.site_map), t.rate_card)


def run_west_daily_invoice(spark: SparkSession, base_dir: str) -> DataFrame:
    """The west invoice of every period, in report order.  The job folder also
    gets one file per report, and the punches that no invoice can hold, by reason."""
    t, run = PayrollTables(spark, base_dir), RunTables(spark, "west-invoice")
    # Both the invoice and the dropped punches come from one pass over the exports.
    current = run.fixed(P.current_by_use(t.punches, t.site_map), "current")
    invoice = west_invoice(west_details(H.west_weekly_hours(P.usable_part(current)), t.rate_card))
    root = job_dir(spark, "west_invoice", base_dir)
    write_report_files(invoice, os.path.join(root, "reports"), ["period"], WEST_HEADERS)
    unbillable_punches(current).write.mode("overwrite").parquet(os.path.join(root, "dropped_punches"))
    run.drop("current")
    return invoice


def run_agency_subtotals(spark: SparkSession, base_dir: str) -> DataFrame:
    """West agency subtotals per period."""
    return agency_subtotals(west_details_from(spark, base_dir))


def run_grand_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """West invoice total per period."""
    return grand_total(agency_subtotals(west_details_from(spark, base_dir)))


def run_seventh_day_workers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Worker-weeks where the seventh straight day became overtime."""
    return seventh_day_workers(_split(spark, base_dir))


def run_negative_hour_weeks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Worker-weeks whose reg + OT differ from the total."""
    return negative_hour_weeks(_split(spark, base_dir))


def run_zero_weeks_dropped(spark: SparkSession, base_dir: str) -> DataFrame:
    """Worker-weeks left off the invoice because they net to zero."""
    return zero_weeks_dropped(_daily(spark, base_dir))


def run_workers_split_across_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Badges with several worker keys in one week."""
    return workers_split_across_keys(run_west_weekly_hours(spark, base_dir))
