"""Reference SQL (DuckDB dialect) for the final results of the streaming jobs
once every input file has arrived, over views named after the tables."""

from payweek.plans.east_sql import LINES_CTE
from payweek.plans.west_sql import CHECK_TS_EXPR, WEST_WEEKLY_HOURS_SQL

PUNCH_STREAM_DEDUP_SQL = """
SELECT DISTINCT punch_id, exported_at, src_file, src_row, warehouse_no, group_name,
       employee_no, agency, last_name, first_name, check_time, all_time
FROM punches"""

# Late arrival: exported after the end of the L-th day after the work date.
LATE_DAYS = 14

PUNCH_STREAM_LATE_QUARANTINE_SQL = f"""
WITH exports AS (
  SELECT *, CAST(check_ts AS DATE) AS work_date FROM (
    SELECT DISTINCT punch_id, exported_at, check_time, all_time,
           {CHECK_TS_EXPR} AS check_ts
    FROM punches)
)
SELECT punch_id, exported_at, work_date,
       CAST(date_diff('day', work_date, CAST(exported_at AS DATE)) AS INTEGER) AS lag_days,
       all_time
FROM exports
WHERE check_ts IS NOT NULL
  AND exported_at > CAST(work_date + INTERVAL {LATE_DAYS} DAY AS TIMESTAMP)"""

PUNCH_STREAM_WEEKLY_HOURS_SQL = WEST_WEEKLY_HOURS_SQL

TIMESHEET_STREAM_AGENCY_TOTALS_SQL = "WITH" + LINES_CTE + """
SELECT period, building, agency, count(*) AS lines,
       coalesce(sum(reg_hours), 0.0) AS reg_hours, coalesce(sum(ot_hours), 0.0) AS ot_hours
FROM lines GROUP BY period, building, agency"""
