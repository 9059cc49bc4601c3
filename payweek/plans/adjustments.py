"""Billing after a week is closed.

A west week is invoiced once, some days after it ends.  Punches that arrive or
change later do not alter that invoice: they are billed as adjustments at the
weekly closes that follow.

Every version of a punch counts from the first close after its export to the
first close after the next version's export.  A worker-week is therefore only
recomputed at the closes where one of its versions comes or goes, and prices
are applied to the change in hours."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from payweek.operators import hours as H
from payweek.operators import punches as P
from payweek.operators.pricing import PRICE_RATE_COLS, join_rates_by_employee, price_hours
from payweek.scratch import RunTables
from payweek.session import job_dir, path_exists
from payweek.sources.tables import PayrollTables

#: Days from a week's Monday to its first close.
CLOSE_DELAY = 9
#: Changes up to this amount are rounding noise.
NO_CHANGE = 1e-6
LEDGER_COLUMNS = ["close_date", "period", "agency", "kind", "hours_change", "payable_change"]


def close_after(period: Column, exported_at: Column, delay: int) -> Column:
    """The period's first close, at midnight, that an export comes before."""
    first = F.date_add(period, delay)
    days_late = F.greatest(F.datediff(F.to_date(exported_at), first) + 1, F.lit(0))
    return F.when(exported_at.isNotNull(), F.date_add(first, (F.ceil(days_late / 7) * 7).cast("int")))


def punch_versions(punches: DataFrame, site_map: DataFrame, delay: int) -> DataFrame:
    """Usable versions of every punch with the closes at which they start to
    count (``opens``) and stop to (``ends``, null for the latest).  A version
    replaced before it was ever billed is left out."""
    distinct = punches.select("punch_id", "exported_at", *P.BILLED_COLUMNS).dropDuplicates(["punch_id", "exported_at"])
    replaced_at = F.lead("exported_at").over(Window.partitionBy("punch_id").orderBy("exported_at"))
    return (P.usable_versions(distinct.withColumn("replaced_at", replaced_at), site_map)
            .withColumn("opens", close_after(F.col("period"), F.col("exported_at"), delay))
            .withColumn("ends", close_after(F.col("period"), F.col("replaced_at"), delay))
            .where("ends is null or ends > opens")
            .select(*H.WORKER_KEY, "work_date", "hours", "opens", "ends"))


def hours_changes(versions: DataFrame) -> DataFrame:
    """Change of each worker-week's regular and overtime hours at each close."""
    week = Window.partitionBy(*H.WORKER_KEY)
    closes = F.array_union(F.collect_set("opens").over(week), F.collect_set("ends").over(week))
    # At the close where a version ends it has no hours, which leaves a trace of weeks that lose all of theirs.
    at_close = (versions.withColumn("closes", closes).withColumn("close_date", F.explode("closes"))
                .where("close_date >= opens and (ends is null or close_date <= ends)")
                .withColumn("hours", F.when(F.coalesce(F.col("close_date") < F.col("ends"), F.lit(True)), F.col("hours"))))
    states = H.west_weekly_hours(at_close, keep_zero=True, key=[*H.WORKER_KEY, "close_date"])
    billed = F.abs("weekly_total") > H.ZERO_TOLERANCE
    before = week.orderBy("close_date")
    now = {x: F.when(billed, F.col(x)).otherwise(0.0) for x in ("reg_hours", "ot_hours")}
    states = states.select(*H.WORKER_KEY, "close_date", *[value.alias(x) for x, value in now.items()])
    return (states.select(*H.WORKER_KEY, "close_date", *[(F.col(x) - F.coalesce(F.lag(x).over(before), F.lit(0.0))).alias(x) for x in now])
            .where("reg_hours != 0 or ot_hours != 0"))


def close_changes(punches: DataFrame, site_map: DataFrame, rate_card: DataFrame, delay: int = CLOSE_DELAY) -> DataFrame:
    """What every close changes: close_date, period, agency, hours_change and
    payable_change, summed over the priced details as agency subtotals are.

    A week's amounts are linear in its hours, so the change in hours is priced."""
    joined = join_rates_by_employee(hours_changes(punch_versions(punches, site_map, delay)), rate_card, PRICE_RATE_COLS)
    return summed(price_hours(joined).select("close_date", "period", "agency", (F.col("reg_hours") + F.col("ot_hours")).alias("hours_change"),
                                             F.col("payable").alias("payable_change")))


def summed(changes: DataFrame) -> DataFrame:
    """One row per close, period and agency; those that change nothing are left out."""
    total = lambda name: F.coalesce(F.sum(name), F.lit(0.0)).alias(name)
    return (changes.groupBy("close_date", "period", "agency").agg(total("hours_change"), total("payable_change"))
            .where((F.abs("hours_change") > NO_CHANGE) | (F.abs("payable_change") > NO_CHANGE)))


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    schema = "period date, agency string, kind string, hours_change double, payable_change double, close_date date"
    return spark.read.schema(schema).parquet(ledger_path).select(*LEDGER_COLUMNS)


def post_closes(changes: DataFrame, ledger_path: str, through: str | None = None, delay: int = CLOSE_DELAY) -> None:
    """Append the closes up to the date ``through`` that the ledger lacks.

    Posted closes stay as they are.  If their amounts no longer agree with
    ``changes``, because punches were delivered long after their export time,
    the difference goes on the next close.  Posting the same again adds nothing."""
    spark, columns = changes.sparkSession, [c for c in LEDGER_COLUMNS if c != "kind"]
    due = changes.select(*columns)
    if path_exists(spark, ledger_path):
        posted = read_ledger(spark, ledger_path)
        last = posted.agg(F.max("close_date")).first()[0]
        if last is not None:
            undone = posted.select("close_date", "period", "agency", (-F.col("hours_change")).alias("hours_change"),
                                   (-F.col("payable_change")).alias("payable_change"))
            following = F.greatest("close_date", F.date_add(F.lit(last), 7))
            due = due.unionByName(undone).withColumn("close_date", F.when(F.col("close_date") <= F.lit(last), following).otherwise(F.col("close_date")))
    if through is not None:
        due = due.where(F.col("close_date") <= F.lit(through).cast("date"))
    kind = F.when(F.col("close_date") == F.date_add("period", delay), "invoice").otherwise("adjustment")
    run = RunTables(spark, "closes")
    new = run.fixed(summed(due).withColumn("kind", kind).select(*LEDGER_COLUMNS), "new")
    (new.repartition("close_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("close_date").parquet(ledger_path))
    run.drop("new")


def run_invoice_adjustment_ledger(spark: SparkSession, base_dir: str, through: str | None = None) -> DataFrame:
    """Post all closes up to ``through`` (default: all that change anything)
    to the job's ledger and return the ledger."""
    t = PayrollTables(spark, base_dir)
    path = os.path.join(job_dir(spark, "invoice_ledger", base_dir), "ledger")
    post_closes(close_changes(t.punches, t.site_map, t.rate_card), path, through)
    return read_ledger(spark, path)
