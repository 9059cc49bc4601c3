"""Next-week billed hours per building, for staffing and budget planning.

West worker-week hours from the punches and east line hours from the
timesheets are aggregated to one number per building and week (partial
aggregation, one small shuffle).  Each building's series is laid on the
calendar of weeks (weeks without hours count as 0) and several one-step
forecasters are computed with window functions over the weeks before each
week: last week, trailing means and simple exponential smoothing.  The
forecaster with the smallest mean absolute error over the training weeks of
all buildings together is chosen (one choice for all buildings generalises
better than a choice per building); it predicts each of the last test weeks
from the actual weeks before it.  The building-week table is written once to
the shared state folder, so the choice and the forecast read it instead of
recomputing the hours.  Everything runs as JVM-side expressions; the work
per building is bounded by the number of calendar weeks.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from payweek.operators.pricing import timesheet_lines
from payweek.plans import west
from payweek.session import state_dir
from payweek.sources.tables import PayrollTables

TEST_WEEKS = 4
TRAILING_WINDOWS = (2, 3, 4, 6, 8)
SMOOTHING = (0.2, 0.4, 0.6, 0.8)

FORECAST_COLUMNS = ["building", "period", "actual_hours", "forecast_hours"]


def building_week_hours(weeks: DataFrame, lines: DataFrame) -> DataFrame:
    """Billed regular plus overtime hours per building and period from west
    worker-weeks and east timesheet lines (null hours skipped)."""
    def hours(df):
        return df.groupBy("building", "period").agg(
            (F.coalesce(F.sum("reg_hours"), F.lit(0.0))
             + F.coalesce(F.sum("ot_hours"), F.lit(0.0))).alias("hours"))
    both = hours(weeks).unionByName(hours(lines))
    return both.groupBy("building", "period").agg(F.sum("hours").alias("hours"))


def calendar_series(hours: DataFrame, span) -> DataFrame:
    """Every building on every Monday of ``span`` (first and last period),
    hours 0 where it billed none.  Each building row explodes the span's
    Mondays, so the grid is buildings x weeks."""
    mondays = F.sequence(F.lit(span["lo"]), F.lit(span["hi"]), F.expr("INTERVAL 7 DAYS"))
    grid = (hours.select("building").distinct()
            .select("building", F.explode(mondays).alias("period")))
    h = hours.select(F.col("building").alias("_b"), F.col("period").alias("_p"), "hours")
    joined = grid.join(h, grid["building"].eqNullSafe(h["_b"]) & (grid["period"] == h["_p"]),
                       "left")
    return joined.select("building", "period", F.coalesce("hours", F.lit(0.0)).alias("hours"))


def _forecasts(history: Column, w: Window) -> list[tuple[str, Column]]:
    """(name, forecast) pairs over the weeks before each row; null when
    there is no earlier week."""
    models = [("last_week", F.lag("hours").over(w))]
    for k in TRAILING_WINDOWS:
        models.append((f"mean_{k}", F.avg("hours").over(w.rowsBetween(-k, -1))))
    for a in SMOOTHING:
        models.append((f"smoothing_{a}",
                       F.aggregate(history, F.lit(None).cast("double"), _smoothing_step(a))))
    return models


def _smoothing_step(a: float):
    """Exponential smoothing update; the first week starts the level."""
    def step(level: Column, y: Column) -> Column:
        return F.coalesce(F.lit(a) * y + F.lit(1 - a) * level, y)
    return step


def weekly_hours_forecast(hours: DataFrame, test_weeks: int = TEST_WEEKS) -> DataFrame:
    """Forecast each of the last ``test_weeks`` periods per building from the
    periods before it, with the forecaster whose one-step error over all
    buildings' training weeks is smallest (the first listed on a tie)."""
    spark = hours.sparkSession
    path = os.path.join(state_dir(spark), "forecast", uuid.uuid4().hex)
    hours.write.parquet(path)
    hours = spark.read.parquet(path)
    span = hours.agg(F.min("period").alias("lo"), F.max("period").alias("hi")).first()
    if span["lo"] is None:
        return hours.sparkSession.createDataFrame(
            [], "building string, period date, actual_hours double, forecast_hours double")
    test_start = F.date_sub(F.lit(span["hi"]), 7 * (test_weeks - 1))
    series = calendar_series(hours, span)
    w = Window.partitionBy("building").orderBy("period")
    history = F.collect_list("hours").over(w.rowsBetween(Window.unboundedPreceding, -1))
    models = _forecasts(history, w)
    wide = series.select(
        "building", "period", "hours", (F.col("period") >= test_start).alias("is_test"),
        F.array(*[F.struct(F.lit(i).alias("rank"), f.alias("guess"))
                  for i, (_, f) in enumerate(models)]).alias("_m"))
    long = (wide.select("building", "period", "hours", "is_test", F.explode("_m").alias("m"))
            .select("building", "period", "hours", "is_test", "m.rank", "m.guess"))
    # One row per forecaster, so the choice is a tiny aggregate; forecasters
    # never scored (no training week with history) count as error 0.
    errors = (long.where(~F.col("is_test")).groupBy("rank")
              .agg(F.avg(F.abs(F.col("guess") - F.col("hours"))).alias("mae")))
    best = {r["rank"]: r["mae"] for r in errors.collect()}
    scores = [(round(best.get(i) or 0.0, 9), i) for i in range(len(models))]
    chosen = min(scores)[1]
    return (long.where(F.col("is_test") & (F.col("rank") == chosen))
            .select("building", "period", F.col("hours").alias("actual_hours"),
                    F.greatest(F.coalesce("guess", F.lit(0.0)), F.lit(0.0))
                    .alias("forecast_hours")))


def run_weekly_hours_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    t = PayrollTables(spark, base_dir)
    weeks = west.weekly_hours_from_punches(t.punches, t.site_map)
    lines = timesheet_lines(t.timesheets)
    return weekly_hours_forecast(building_week_hours(weeks, lines))
