"""How long the workers that each agency supplies stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from payweek.operators import punches as P
from payweek.plans.west_sql import CURRENT_PUNCHES_SQL, PARSE_CHECK_TIME_SQL
from payweek.scratch import RunTables
from payweek.sources.tables import PayrollTables

AGENCY_RETENTION_SQL = f"""
WITH worked AS (
  SELECT c.employee_no, c.agency, t.check_ts, t.period, c.punch_id
  FROM ({CURRENT_PUNCHES_SQL}) c JOIN ({PARSE_CHECK_TIME_SQL}) t USING (punch_id)
  WHERE t.valid AND c.employee_no IS NOT NULL AND c.all_time > 0),
starts AS (
  SELECT employee_no, agency, period AS start_period FROM worked
  QUALIFY row_number() OVER (PARTITION BY employee_no ORDER BY check_ts, punch_id) = 1),
weeks AS (
  SELECT agency, start_period, count(*) AS started,
         unnest(range(0, ((SELECT max(period) FROM worked) - start_period) // 7 + 1))::INT AS week_no
  FROM starts GROUP BY agency, start_period),
seen AS (
  SELECT s.*, (w.period - s.start_period) // 7 AS week_no, max((w.period - s.start_period) // 7) OVER (PARTITION BY employee_no) AS last
  FROM starts s JOIN (SELECT DISTINCT employee_no, period FROM worked) w USING (employee_no))
SELECT w.agency, w.start_period, w.week_no, w.started,
       count(DISTINCT s.employee_no) FILTER (s.week_no = w.week_no) AS active,
       count(DISTINCT s.employee_no) FILTER (s.last >= w.week_no) AS staying
FROM weeks w JOIN seen s ON s.start_period = w.start_period AND s.agency IS NOT DISTINCT FROM w.agency
GROUP BY ALL
"""


def agency_retention_cohorts(punches: DataFrame) -> DataFrame:
    """Workers by agency and first week, and how many work in each later one.

    A badge belongs to the agency of its first punch with hours, wherever it
    works later.  One row per week up to the last of all: week_no (from 0),
    started, active (working in that week) and staying (in that week or a
    later one), zeros included."""
    columns = ["employee_no", "agency", "check_time", "all_time"]
    worked = P.with_check_time(P.current_punches(punches, columns=columns)).where("valid and employee_no is not null and all_time > 0")
    badges = (worked.groupBy("employee_no", "period").agg(F.min(F.struct("check_ts", "punch_id", "agency")).alias("first"))
              .groupBy("employee_no").agg(F.min("first")["agency"].alias("agency"), F.min("period").alias("start_period"),
                                          F.max("period").alias("last"), F.collect_set("period").alias("periods")))
    badges = RunTables(punches.sparkSession, "retention").fixed(badges, "badges")
    final = badges.agg(F.max("last")).first()[0]
    weeks = F.explode(F.sequence("start_period", F.lit(final).cast("date"), F.expr("interval 7 days"))).alias("week")
    return (badges.select("*", weeks).groupBy("agency", "start_period", "week")
            .agg(F.count("*").alias("started"), F.count_if(F.array_contains("periods", F.col("week"))).alias("active"),
                 F.count_if(F.col("last") >= F.col("week")).alias("staying"))
            .select("agency", "start_period", (F.datediff("week", "start_period") / 7).cast("int").alias("week_no"), "started", "active", "staying"))


def run_agency_retention_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retention of every agency's workers by first week."""
    return agency_retention_cohorts(PayrollTables(spark, base_dir).punches)
