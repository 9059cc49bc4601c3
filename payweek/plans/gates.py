"""Attendance from the taps at the sites' gates: shifts, badges inside two
sites at once, and the hours billed against the hours inside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from payweek.operators import hours as H
from payweek.operators import punches as P
from payweek.sources.tables import PayrollTables


def hours_between(start: str, end: str) -> F.Column:
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / 3.6e9


def gate_shift_hours(taps: DataFrame, site_map: DataFrame, repeat_seconds: int = 120,
                     longest_hours: float = 16.0) -> DataFrame:
    """Pair each badge's taps at one gate into shifts.

    A tap soon after one in the same direction repeats it and is dropped, and
    so is the copy of a row.  An 'in' directly followed by an 'out' is a
    shift, unless it would be too long; every other tap is listed as one
    without a partner.  Taps without a badge or a direction are left out.
    Both windows share one shuffle and sort."""
    order = Window.partitionBy("employee_no", "warehouse_no").orderBy("tapped_at", F.desc("way"), "tap_id")
    tapped = (taps.withColumn("way", F.lower("direction"))
              .where(F.col("employee_no").isNotNull() & F.col("way").isin("in", "out"))
              .withColumn("before_way", F.lag("way").over(order))
              .withColumn("before_at", F.lag("tapped_at").over(order)))
    repeats = ((F.col("way") == F.col("before_way"))
               & (hours_between("before_at", "tapped_at") * 3600 < repeat_seconds))
    this = F.struct("way", "tap_id", F.col("tapped_at").alias("at"))
    kept = (tapped.where(~F.coalesce(repeats, F.lit(False)))
            .withColumn("before", F.lag(this).over(order)).withColumn("after", F.lead(this).over(order)))
    is_in = F.col("way") == "in"
    left_by = is_in & (F.col("after.way") == "out") & (hours_between("tapped_at", "after.at") <= longest_hours)
    came_by = ~is_in & (F.col("before.way") == "in") & (hours_between("before.at", "tapped_at") <= longest_hours)
    status = F.when(left_by, "shift").when(is_in, "no_out").otherwise("no_in")
    rows = kept.where(~F.coalesce(came_by, F.lit(False))).select(
        "employee_no", "warehouse_no", status.alias("status"),
        F.when(is_in, F.col("tap_id")).alias("in_tap_id"),
        F.when(left_by, F.col("after.tap_id")).when(~is_in, F.col("tap_id")).alias("out_tap_id"),
        F.when(is_in, F.col("tapped_at")).alias("in_at"),
        F.when(left_by, F.col("after.at")).when(~is_in, F.col("tapped_at")).alias("out_at"))
    return P.with_site(rows, site_map, ("building",)).select(
        "employee_no", "warehouse_no", "building", F.to_date(F.coalesce("in_at", "out_at")).alias("work_date"), "status",
        "in_tap_id", "out_tap_id", "in_at", "out_at", hours_between("in_at", "out_at").alias("hours"))


def overlapping_shifts(gate_rows: DataFrame) -> DataFrame:
    """Pairs of a badge's shifts that share time, each pair once.

    The later shift is looked up among those that reach the day it begins on,
    so a badge's shifts of other days never meet."""
    shifts = gate_rows.where("status = 'shift'").select("employee_no", "in_tap_id", "building", "in_at", "out_at")
    first = shifts.select("employee_no", *[F.col(c).alias(f"first_{c}") for c in shifts.columns[1:]],
                          F.explode(F.sequence(F.to_date("in_at"), F.to_date("out_at"))).alias("day"))
    second = shifts.select("employee_no", *[F.col(c).alias(f"second_{c}") for c in shifts.columns[1:]],
                           F.to_date("in_at").alias("day"))
    earlier = F.struct("first_in_at", "first_in_tap_id") < F.struct("second_in_at", "second_in_tap_id")
    pairs = (first.join(second, ["employee_no", "day"])
             .where(earlier & (F.col("second_in_at") < F.col("first_out_at")))
             .withColumn("overlap_end", F.least("first_out_at", "second_out_at")))
    return pairs.select("employee_no", "first_in_tap_id", "second_in_tap_id", "first_building", "second_building",
                        F.col("second_in_at").alias("overlap_start"),
                        hours_between("second_in_at", "overlap_end").alias("overlap_hours"))


def billed_vs_clocked_hours(daily: DataFrame, gate_rows: DataFrame, taps: DataFrame, site_map: DataFrame) -> DataFrame:
    """Hours billed and hours inside the gates per badge, building and day.

    Only buildings with a tap at their gate are compared.  Taps without a
    partner are counted, since they may explain a difference."""
    key = ["employee_no", "building", "work_date"]
    gated = site_map.join(taps.select("warehouse_no").distinct(), "warehouse_no", "left_semi").select("building")
    billed = daily.select(*key, F.col("hours").alias("billed"), F.lit(0.0).alias("clocked"), F.lit(0).alias("unpaired"))
    clocked = gate_rows.select(*key, F.lit(0.0).alias("billed"), F.coalesce("hours", F.lit(0.0)).alias("clocked"),
                               (F.col("status") != "shift").cast("int").alias("unpaired"))
    return (billed.unionByName(clocked).join(gated, "building", "left_semi").groupBy(*key)
            .agg(F.sum("billed").alias("billed_hours"), F.sum("clocked").alias("clocked_hours"),
                 F.sum("unpaired").alias("unpaired_taps"))
            .withColumn("difference", F.col("billed_hours") - F.col("clocked_hours")))


# ---- jobs over a folder of tables ----------------------------------------

def run_gate_shift_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shifts from gate taps, and taps without a partner."""
    t = PayrollTables(spark, base_dir)
    return gate_shift_hours(t.clock_taps, t.site_map)


def run_overlapping_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Badges that were inside two sites at the same time."""
    return overlapping_shifts(run_gate_shift_hours(spark, base_dir))


def run_billed_vs_clocked_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Billed hours against hours inside the gates, per badge, building and day."""
    t = PayrollTables(spark, base_dir)
    return billed_vs_clocked_hours(H.daily_hours(P.usable_punches(t.punches, t.site_map)),
                                   gate_shift_hours(t.clock_taps, t.site_map), t.clock_taps, t.site_map)
