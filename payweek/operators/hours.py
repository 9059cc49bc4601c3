"""Worker-week hours under the west rules: daily sums, straight-day streaks,
daily and seventh-day overtime, and the weekly regular cap.

Worker-weeks come from one aggregate with a sum for each day, merged map-side
before the only shuffle.  Jobs that list days use one aggregate on (worker key,
work_date) and one window by worker key over at most seven daily rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from payweek.functions import overtime as ot
from payweek.functions.clock import day_of_period

# The worker key: the same badge in another building, group or agency, or
# with another name spelling, is another key with its own overtime allowance.
WORKER_KEY = ["period", "employee_no", "agency", "building", "group_name",
              "last_name", "first_name"]

ZERO_TOLERANCE = 1e-9


def daily_hours(usable: DataFrame) -> DataFrame:
    """Sum usable punch hours per worker key and work date (split shifts
    merge before the eight-hour test).  Null hours are skipped; a day of
    only null hours sums to 0; negative and zero hours count."""
    return (usable.groupBy(*WORKER_KEY, "work_date")
            .agg(F.coalesce(F.sum("hours"), F.lit(0.0)).alias("hours"),
                 F.count(F.lit(1)).alias("records")))


def consecutive_day_streak(daily: DataFrame) -> DataFrame:
    """Number each day by its place in the worker's run of straight worked
    days (hours > 0) within the period.

    A day not worked has streak 0.  A calendar date with no row, or not
    worked, breaks the run.  Runs never cross the period boundary and never
    reset at 7.  Gaps-and-islands over the day index: a worked day starts a
    run unless the previous row is the previous calendar date and worked."""
    w = Window.partitionBy(*WORKER_KEY).orderBy("work_date")
    worked = F.col("hours") > 0
    day = day_of_period(F.col("work_date"), F.col("period"))
    prev_day = F.lag(day).over(w)
    prev_worked = F.lag(worked).over(w)
    starts = worked & (prev_day.isNull() | (prev_day != day - 1) | ~prev_worked)
    marked = (daily.withColumn("_day", day)
              .withColumn("_start", F.when(starts, F.col("_day"))))
    run_start = F.max("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))
    return (marked.withColumn(
        "streak",
        F.when(worked, F.col("_day") - run_start + 1).otherwise(0).cast("int"))
        .drop("_day", "_start"))


def daily_overtime_split(streaks: DataFrame) -> DataFrame:
    """Split each day's hours: the first 8 regular on streak days 1-6, all
    overtime from the seventh straight day, nothing on days not worked."""
    h, s = F.col("hours"), F.col("streak")
    return (streaks.withColumn("reg", ot.daily_regular(h, s))
            .withColumn("ot", ot.daily_overtime(h, s)))


def weekly_hours(split: DataFrame, keep_zero: bool = False, **others: F.Column) -> DataFrame:
    """Total each worker-week: weekly_total sums all days (negative days
    included); reg_hours caps the regular sum at 40 and moves the rest to
    ot_hours.  Weeks netting to exactly zero are dropped unless
    ``keep_zero``; a negative day lowers the total but not reg or OT.
    ``others`` are further aggregates of the daily rows to return."""
    agg = split.groupBy(*WORKER_KEY).agg(
        F.sum("hours").alias("weekly_total"),
        F.sum("reg").alias("_r"), F.sum("ot").alias("_o"),
        *[value.alias(name) for name, value in others.items()])
    out = agg.select(
        *WORKER_KEY, "weekly_total",
        ot.capped_regular(F.col("_r")).alias("reg_hours"),
        ot.capped_overtime(F.col("_r"), F.col("_o")).alias("ot_hours"), *others)
    if not keep_zero:
        out = out.where(F.abs("weekly_total") > ZERO_TOLERANCE)
    return out


def west_weekly_hours(usable: DataFrame, keep_zero: bool = False, key: list[str] = WORKER_KEY) -> DataFrame:
    """Usable punches -> worker-weeks with weekly_total, reg_hours, ot_hours.

    One aggregate sums the seven days of each worker-week, merged map-side
    before its only shuffle.  A run of seven straight days within a week can
    only be the whole week, so Sunday alone may be a seventh day; no window
    over the days is needed.  A longer ``key`` keeps several states of a
    worker-week apart."""
    wide = _day_sums(usable, key)
    days = [F.col(f"d{i}") for i in range(1, 8)]
    worked = [F.when(day > 0, 1).otherwise(0) for day in days]
    # Only 0, 1 to 6, and 7 or more matter for a day's place in its run.
    streaks = [*worked[:6], F.when(sum(worked[1:], worked[0]) == 7, 7).otherwise(worked[6])]
    total = lambda values: sum(values[1:], values[0])
    split = wide.select(*key, total(days).alias("weekly_total"),
                        total([ot.daily_regular(h, s) for h, s in zip(days, streaks)]).alias("_r"),
                        total([ot.daily_overtime(h, s) for h, s in zip(days, streaks)]).alias("_o"))
    out = split.select(*key, "weekly_total", ot.capped_regular(F.col("_r")).alias("reg_hours"),
                       ot.capped_overtime(F.col("_r"), F.col("_o")).alias("ot_hours"))
    return out if keep_zero else out.where(F.abs("weekly_total") > ZERO_TOLERANCE)


def _day_sums(hours: DataFrame, key: list[str]) -> DataFrame:
    """Hours of Monday to Sunday as d1 to d7, 0 for a day without any."""
    day = day_of_period(F.col("work_date"), F.col("period"))
    return hours.groupBy(*key).agg(*[F.coalesce(F.sum(F.when(day == i, F.col("hours"))), F.lit(0.0)).alias(f"d{i + 1}") for i in range(7)])


def hours_by_day_pivot(daily: DataFrame) -> DataFrame:
    """One row per worker-week with d1..d7 = Monday..Sunday hours (0 when the
    day has no row) and weekly_total.  The seven columns are fixed, so this
    is a conditional aggregate, not a data-dependent pivot."""
    wide = _day_sums(daily, WORKER_KEY)
    total = sum((F.col(f"d{i + 1}") for i in range(7)), F.lit(0.0))
    return wide.withColumn("weekly_total", total)
