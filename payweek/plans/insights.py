"""Reports over both regions' priced details: agency spend and its trend,
department labor cost, overtime share, reconciliation, and audits of
unpriced, blank-rate and duplicated billing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from payweek.functions.text import clean_text
from payweek.operators import hours as H
from payweek.operators import punches as P
from payweek.operators.pricing import PRICE_RATE_COLS, join_rates_by_employee, price_hours, rate_entries, timesheet_lines
from payweek.plans import east, west
from payweek.scratch import RunTables
from payweek.sources.tables import PayrollTables


def _sum0(col: Column | str) -> Column:
    return F.coalesce(F.sum(col), F.lit(0.0))


def combined_details(east_details: DataFrame, west_details: DataFrame) -> DataFrame:
    """East and west priced details in one shape, tagged with their source.

    ``worker`` is the billed identity: the name key in the east, the badge
    number in the west."""
    cols = ["period", "building", "agency", "department", "position", "rate_id",
            "weekly_total", "reg_hours", "ot_hours", "salary", "bonus", "payable",
            "bill_reg", "bill_ot", "bonus_reg", "bonus_ot"]
    e = east_details.select(F.lit("east").alias("source"), *cols,
                            F.col("full_key").alias("worker"))
    w = west_details.select(F.lit("west").alias("source"), *cols,
                            F.col("employee_no").cast("string").alias("worker"))
    return e.unionByName(w)


def agency_week_spend(details: DataFrame) -> DataFrame:
    """What each agency is owed each week across both regions.

    Agencies are compared trimmed and case-folded; null agencies drop.  One
    aggregate over the union of both regions' details."""
    tagged = (details.withColumn("agency", clean_text(F.col("agency")))
              .where(F.col("agency").isNotNull()))
    is_east = F.col("source") == "east"
    return (tagged.groupBy("period", "agency").agg(
        _sum0(F.when(is_east, F.col("payable"))).alias("east_payable"),
        _sum0(F.when(~is_east, F.col("payable"))).alias("west_payable"),
        F.countDistinct(F.when(F.col("worker").isNotNull(),
                               F.concat_ws(":", "source", "worker"))).alias("workers"),
        (_sum0("reg_hours") + _sum0("ot_hours")).alias("hours"))
        .withColumn("total_payable", F.col("east_payable") + F.col("west_payable"))
        .select("period", "agency", "east_payable", "west_payable", "total_payable",
                F.col("workers").cast("long"), "hours"))


def agency_cost_trend(spend: DataFrame) -> DataFrame:
    """Week-over-week change of each agency's total payable, weeks without
    billing between its first and last week filled with 0.

    The per-agency week calendar is generated with ``sequence`` from the
    agency's first and last week; the lag window holds one row per week."""
    span = spend.groupBy("agency").agg(F.min("period").alias("lo"), F.max("period").alias("hi"))
    weeks = span.select("agency", F.explode(
        F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("period"))
    filled = (weeks.join(spend.select("agency", "period", "total_payable"),
                         ["agency", "period"], "left")
              .withColumn("total_payable", F.coalesce("total_payable", F.lit(0.0))))
    w = Window.partitionBy("agency").orderBy("period")
    prev = F.lag("total_payable").over(w)
    return (filled.withColumn("prev_payable", prev)
            .withColumn("change", F.col("total_payable") - F.col("prev_payable"))
            .withColumn("pct_change", F.when(F.col("prev_payable") != 0,
                                             F.col("change") / F.col("prev_payable")))
            .select("agency", "period", "total_payable", "prev_payable", "change", "pct_change"))


def department_labor_cost(details: DataFrame) -> DataFrame:
    """Weekly hours, salary and billed amount per building, department and
    position of details that matched a rate entry."""
    matched = details.where(F.col("rate_id").isNotNull())
    agg = matched.groupBy("period", "building", "department", "position").agg(
        F.count(F.lit(1)).alias("details"),
        _sum0("reg_hours").alias("reg_hours"), _sum0("ot_hours").alias("ot_hours"),
        _sum0("salary").alias("salary"), _sum0("payable").alias("payable"),
        F.count("payable").alias("_priced"))
    hours = F.col("reg_hours") + F.col("ot_hours")
    return (agg.withColumn("avg_bill_rate",
                           F.when((hours != 0) & (F.col("_priced") > 0),
                                  F.col("payable") / hours))
            .drop("_priced"))


def overtime_share_by_site(lines: DataFrame, weeks: DataFrame) -> DataFrame:
    """Share of hours that are overtime per building and week, from east
    timesheet lines (with building and overtime) and west worker-weeks."""
    e = (lines.where(F.col("building").isNotNull() & F.col("ot_hours").isNotNull())
         .select("period", "building", "reg_hours", "ot_hours"))
    w = weeks.select("period", "building", "reg_hours", "ot_hours")
    agg = e.unionByName(w).groupBy("period", "building").agg(
        _sum0("reg_hours").alias("reg_hours"), _sum0("ot_hours").alias("ot_hours"))
    total = F.col("reg_hours") + F.col("ot_hours")
    return agg.withColumn("ot_share", F.when(total > 0, F.col("ot_hours") / total))


def hours_reconciliation(east_details: DataFrame, west_details: DataFrame,
                         lines: DataFrame, weeks: DataFrame) -> DataFrame:
    """Per report and period: hours on total rows, on subtotal rows, in the
    source (lines or worker-weeks with an agency, each counted once), and
    the hours duplicated by multiple rate matches.

    Subtotals and totals are summed from the details on their own, as two
    grouping sets of one pass over them."""
    hours = F.when(F.col("agency").isNotNull(), F.coalesce("reg_hours", F.lit(0.0)) + F.coalesce("ot_hours", F.lit(0.0)))

    def summary(details, report_keys):
        rows = (details.select(*report_keys, "agency", hours.alias("hours"))
                .groupingSets([[*report_keys, "agency"], report_keys], *report_keys, "agency")
                .agg(_sum0("hours").alias("hours"), F.grouping("agency").alias("is_total")))
        return rows.groupBy("period").agg(_sum0(F.when(F.col("is_total") == 1, F.col("hours"))).alias("total_hours"),
                                          _sum0(F.when(F.col("is_total") == 0, F.col("hours"))).alias("subtotal_hours"))

    def source(df):
        return df.where(F.col("agency").isNotNull()).groupBy("period").agg(_sum0(hours).alias("source_hours"))

    parts = []
    for name, det, keys, src in [("east", east_details, ["period", "building"], lines),
                                 ("west", west_details, ["period"], weeks)]:
        joined = summary(det, keys).join(source(src), "period", "full")
        parts.append(joined.select(
            F.lit(name).alias("report"), "period",
            F.coalesce("total_hours", F.lit(0.0)).alias("total_hours"),
            F.coalesce("subtotal_hours", F.lit(0.0)).alias("subtotal_hours"),
            F.coalesce("source_hours", F.lit(0.0)).alias("source_hours")))
    out = parts[0].unionByName(parts[1])
    return out.withColumn("duplicated_hours", F.col("subtotal_hours") - F.col("source_hours"))


def unmatched_workers(east_details: DataFrame, weeks_joined: DataFrame) -> DataFrame:
    """Billed attendance with no rate entry: east lines unmatched by name in
    their building, west worker-weeks unmatched by badge."""
    e = (east_details.where(F.col("rate_id").isNull())
         .select(F.lit("east").alias("source"), F.col("line_id").cast("string").alias("ref"),
                 "period", "building", "agency", "weekly_total"))
    ref = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit(""))
                             for c in ["employee_no", "agency", "building", "group_name",
                                       "last_name", "first_name"]])
    w = (weeks_joined.where(F.col("r_rate_id").isNull())
         .select(F.lit("west").alias("source"), ref.alias("ref"),
                 "period", "building", "agency", "weekly_total"))
    return e.unionByName(w)


BLANK_RATE_FIELDS = ["bill_reg", "bill_ot", "bonus_reg", "bonus_ot", "reg_hours", "ot_hours"]


def blank_rate_exposure(details: DataFrame) -> DataFrame:
    """Matched details whose payable is blank, naming the blank fields."""
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in BLANK_RATE_FIELDS])
    return (details.where(F.col("rate_id").isNotNull() & F.col("payable").isNull())
            .select("source", "period", "building", "agency", "rate_id", "reg_hours",
                    "ot_hours", "salary", missing.alias("missing")))


def duplicate_rate_keys(rate_card: DataFrame) -> DataFrame:
    """Rate-card keys held by two or more entries: badge numbers, and
    building plus name key.  Both kinds go through one aggregate."""
    rates = rate_entries(rate_card)
    by_badge = rates.where(F.col("employee_no").isNotNull()).select(
        F.lit("employee_no").alias("kind"), F.col("employee_no").cast("string").alias("value"),
        "rate_id")
    by_name = rates.where(F.col("building").isNotNull() & F.col("full_key").isNotNull()).select(
        F.lit("building_name").alias("kind"),
        F.concat(F.col("building"), F.lit("|"), F.col("full_key")).alias("value"), "rate_id")
    return (by_badge.unionByName(by_name).groupBy("kind", "value")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.array_sort(F.collect_list("rate_id")).alias("rate_ids"))
            .where(F.col("entries") >= 2))


def late_punch_report(classified: DataFrame, lag_days: int = 7) -> DataFrame:
    """Per building and week, punch records exported more than ``lag_days``
    after their work date (a null building is its own group)."""
    valid = classified.where(F.col("valid"))
    deadline = F.to_timestamp_ntz(F.date_add("work_date", lag_days))
    late = valid.where(F.col("exported_at") > deadline)
    return late.groupBy("period", "building").agg(
        F.count(F.lit(1)).alias("late_records"),
        F.sum("all_time").alias("late_hours"),
        F.max(F.date_diff(F.to_date("exported_at"), F.col("work_date"))).cast("int")
        .alias("max_lag_days"))


def approx_distinct_workers(parsed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct badges per agency and week.

    With a 1% relative standard deviation the estimate stays well inside 5%."""
    return (parsed.where(F.col("valid") & F.col("agency").isNotNull())
            .groupBy("period", "agency")
            .agg(F.approx_count_distinct("employee_no", rsd).cast("long").alias("workers")))


def approx_weekly_hours_quantiles(weeks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimated median, 90th and 99th percentile of worker-week hours per
    building (rank error at most 1/accuracy), with the exact row count."""
    q = F.percentile_approx("weekly_total", [0.5, 0.9, 0.99], accuracy)
    return (weeks.groupBy("building")
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
            .select("building", "rows", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def correction_impact(punches: DataFrame, site_map: DataFrame, rate_card: DataFrame) -> DataFrame:
    """How later punch corrections change each agency's weekly west payable,
    comparing the first export of every record with the latest.

    Both states of a worker-week go through one aggregate and one rate join."""
    usable = P.usable_versions(P.first_and_current_punches(punches), site_map)
    weeks = H.west_weekly_hours(usable, key=[*H.WORKER_KEY, "state"])
    priced = price_hours(join_rates_by_employee(weeks, rate_card, PRICE_RATE_COLS))
    payable = priced.groupBy("period", "agency").agg(*[
        _sum0(F.when(F.col("state") == state, F.col("payable"))).alias(f"{state}_payable") for state in ("first", "current")])

    versions = punches.groupBy("punch_id").agg(
        F.max_by(F.struct("agency", "check_time"), F.col("exported_at")).alias("row"),
        (F.min("exported_at") != F.max("exported_at")).alias("corrected")).where("corrected").select("row.*")
    corrected = (P.with_check_time(versions).where(F.col("agency").isNotNull() & F.col("period").isNotNull())
                 .groupBy("period", "agency").agg(F.count(F.lit(1)).alias("corrected_records")))
    out = (payable.join(corrected, ["period", "agency"], "left")
           .withColumn("corrected_records", F.coalesce("corrected_records", F.lit(0)).cast("long"))
           .withColumn("delta", F.col("current_payable") - F.col("first_payable")))
    return (out.where((F.abs("delta") > 1e-6) | (F.col("corrected_records") > 0))
            .select("period", "agency", "first_payable", "current_payable", "delta",
                    "corrected_records"))


# ---- jobs over a folder of tables ----------------------------------------

def _combined(spark: SparkSession, base_dir: str) -> DataFrame:
    return combined_details(east.east_details_from(spark, base_dir),
                            west.west_details_from(spark, base_dir))


def run_agency_week_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each agency is owed per week across both regions."""
    return agency_week_spend(_combined(spark, base_dir))


def run_agency_cost_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Week-over-week change in each agency's pay."""
    return agency_cost_trend(run_agency_week_spend(spark, base_dir))


def run_department_labor_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly cost per building, department and position."""
    return department_labor_cost(_combined(spark, base_dir))


def run_overtime_share_by_site(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overtime share of hours per building and week."""
    t = PayrollTables(spark, base_dir)
    return overtime_share_by_site(timesheet_lines(t.timesheets),
                                  west.weekly_hours_from_punches(t.punches, t.site_map))


def run_hours_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invoice totals against subtotals and source hours per week."""
    t = PayrollTables(spark, base_dir)
    # Written once: both the details and the source hours read the worker-weeks.
    weeks = RunTables(spark, "reconciliation").fixed(west.weekly_hours_from_punches(t.punches, t.site_map), "weeks")
    return hours_reconciliation(east.east_details(t.timesheets, t.rate_card),
                                west.west_details(weeks, t.rate_card),
                                timesheet_lines(t.timesheets), weeks)


def run_unmatched_workers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Billed attendance without a rate entry."""
    t = PayrollTables(spark, base_dir)
    weeks = west.weekly_hours_from_punches(t.punches, t.site_map)
    joined = join_rates_by_employee(weeks, t.rate_card, [])
    return unmatched_workers(east.east_details(t.timesheets, t.rate_card), joined)


def run_blank_rate_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matched details with a blank payable and the fields to fix."""
    return blank_rate_exposure(_combined(spark, base_dir))


def run_duplicate_rate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rate-card keys held by several entries."""
    return duplicate_rate_keys(PayrollTables(spark, base_dir).rate_card)


def run_late_punch_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late-arriving punch records per building and week."""
    t = PayrollTables(spark, base_dir)
    return late_punch_report(P.classified_punches(t.punches, t.site_map))


def run_approx_distinct_workers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct badges per agency and week."""
    t = PayrollTables(spark, base_dir)
    return approx_distinct_workers(P.with_check_time(P.current_punches(t.punches)))


def run_approx_weekly_hours_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated worker-week hour quantiles per building."""
    t = PayrollTables(spark, base_dir)
    return approx_weekly_hours_quantiles(west.weekly_hours_from_punches(t.punches, t.site_map))


def run_correction_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payable change from punch corrections per agency and week."""
    t = PayrollTables(spark, base_dir)
    return correction_impact(t.punches, t.site_map, t.rate_card)

