"""Reference SQL (DuckDB dialect) for the cross-region reports and audits."""

from payweek.plans.east_sql import EAST_DETAILS_CTE, LINES_CTE
from payweek.plans.west_sql import PARSED_PUNCHES_CTE, WEST_DETAILS_CTE

COMBINED_CTE = WEST_DETAILS_CTE + "," + EAST_DETAILS_CTE + """,
combined AS (
  SELECT 'east' AS source, period, building, agency, department, position, rate_id,
         weekly_total, reg_hours, ot_hours, salary, bonus, payable, bill_reg, bill_ot,
         bonus_reg, bonus_ot, full_key AS worker FROM east
  UNION ALL
  SELECT 'west', period, building, agency, department, position, rate_id, weekly_total,
         reg_hours, ot_hours, salary, bonus, payable, bill_reg, bill_ot, bonus_reg, bonus_ot,
         CAST(employee_no AS VARCHAR) FROM details
),
spend AS (
  SELECT period, lower(trim(agency)) AS agency,
         coalesce(sum(payable) FILTER (WHERE source = 'east'), 0.0) AS east_payable,
         coalesce(sum(payable) FILTER (WHERE source = 'west'), 0.0) AS west_payable,
         coalesce(sum(payable) FILTER (WHERE source = 'east'), 0.0)
           + coalesce(sum(payable) FILTER (WHERE source = 'west'), 0.0) AS total_payable,
         count(DISTINCT source || ':' || worker) AS workers,
         coalesce(sum(reg_hours), 0.0) + coalesce(sum(ot_hours), 0.0) AS hours
  FROM combined WHERE agency IS NOT NULL GROUP BY ALL
)"""

AGENCY_WEEK_SPEND_SQL = "WITH" + COMBINED_CTE + "\nSELECT * FROM spend"

AGENCY_COST_TREND_SQL = "WITH" + COMBINED_CTE + """,
span AS (SELECT agency, min(period) AS lo, max(period) AS hi FROM spend GROUP BY agency),
cal AS (
  SELECT agency, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS period FROM span
),
filled AS (
  SELECT c.agency, c.period, coalesce(s.total_payable, 0.0) AS total_payable
  FROM cal c LEFT JOIN spend s USING (agency, period)
)
SELECT agency, period, total_payable,
       lag(total_payable) OVER (PARTITION BY agency ORDER BY period) AS prev_payable,
       total_payable - lag(total_payable) OVER (PARTITION BY agency ORDER BY period) AS change,
       CASE WHEN lag(total_payable) OVER (PARTITION BY agency ORDER BY period) <> 0
            THEN (total_payable - lag(total_payable) OVER (PARTITION BY agency ORDER BY period))
                 / lag(total_payable) OVER (PARTITION BY agency ORDER BY period) END AS pct_change
FROM filled"""

DEPARTMENT_LABOR_COST_SQL = "WITH" + COMBINED_CTE + """
SELECT period, building, department, position, count(*) AS details,
       coalesce(sum(reg_hours), 0.0) AS reg_hours, coalesce(sum(ot_hours), 0.0) AS ot_hours,
       coalesce(sum(salary), 0.0) AS salary, coalesce(sum(payable), 0.0) AS payable,
       CASE WHEN coalesce(sum(reg_hours), 0.0) + coalesce(sum(ot_hours), 0.0) <> 0
             AND count(payable) > 0
            THEN coalesce(sum(payable), 0.0)
                 / (coalesce(sum(reg_hours), 0.0) + coalesce(sum(ot_hours), 0.0)) END AS avg_bill_rate
FROM combined WHERE rate_id IS NOT NULL GROUP BY ALL"""

OVERTIME_SHARE_BY_SITE_SQL = "WITH" + WEST_DETAILS_CTE + "," + LINES_CTE + """,
both_regions AS (
  SELECT period, building, reg_hours, ot_hours FROM lines
  WHERE building IS NOT NULL AND ot_hours IS NOT NULL
  UNION ALL
  SELECT period, building, reg_hours, ot_hours FROM weeks
)
SELECT period, building, sum(reg_hours) AS reg_hours, sum(ot_hours) AS ot_hours,
       CASE WHEN sum(reg_hours) + sum(ot_hours) > 0
            THEN sum(ot_hours) / (sum(reg_hours) + sum(ot_hours)) END AS ot_share
FROM both_regions GROUP BY ALL"""

BLANK_RATE_EXPOSURE_SQL = "WITH" + COMBINED_CTE + """
SELECT source, period, building, agency, rate_id, reg_hours, ot_hours, salary,
       concat_ws(',', CASE WHEN bill_reg IS NULL THEN 'bill_reg' END,
                      CASE WHEN bill_ot IS NULL THEN 'bill_ot' END,
                      CASE WHEN bonus_reg IS NULL THEN 'bonus_reg' END,
                      CASE WHEN bonus_ot IS NULL THEN 'bonus_ot' END,
                      CASE WHEN reg_hours IS NULL THEN 'reg_hours' END,
                      CASE WHEN ot_hours IS NULL THEN 'ot_hours' END) AS missing
FROM combined WHERE rate_id IS NOT NULL AND payable IS NULL"""

UNMATCHED_WORKERS_SQL = "WITH" + COMBINED_CTE + """
SELECT 'east' AS source, CAST(line_id AS VARCHAR) AS ref, period, building, agency, weekly_total
FROM east WHERE rate_id IS NULL
UNION ALL
SELECT 'west', concat_ws('|', coalesce(CAST(employee_no AS VARCHAR), ''), coalesce(agency, ''),
       coalesce(building, ''), coalesce(group_name, ''), coalesce(last_name, ''),
       coalesce(first_name, '')), period, building, agency, weekly_total
FROM details WHERE rate_id IS NULL"""

HOURS_RECONCILIATION_SQL = "WITH" + COMBINED_CTE + """,
east_sub AS (
  SELECT period, building, agency, coalesce(sum(reg_hours), 0.0) AS reg_hours,
         coalesce(sum(ot_hours), 0.0) AS ot_hours
  FROM east WHERE agency IS NOT NULL GROUP BY ALL
),
rec AS (
  SELECT 'east' AS report, p.period, coalesce(sum(s.reg_hours + s.ot_hours), 0.0) AS subtotal_hours
  FROM (SELECT DISTINCT period FROM east) p LEFT JOIN east_sub s ON s.period = p.period
  GROUP BY p.period
  UNION ALL
  SELECT 'west', p.period, coalesce(sum(s.reg_hours + s.ot_hours), 0.0)
  FROM (SELECT DISTINCT period FROM details) p LEFT JOIN subtotals s ON s.period = p.period
  GROUP BY p.period
),
src AS (
  SELECT 'east' AS report, period, sum(reg_hours + coalesce(ot_hours, 0.0)) AS source_hours
  FROM lines WHERE agency IS NOT NULL GROUP BY period
  UNION ALL
  SELECT 'west', period, sum(reg_hours + ot_hours) FROM weeks WHERE agency IS NOT NULL GROUP BY period
)
SELECT report, period, coalesce(r.subtotal_hours, 0.0) AS total_hours,
       coalesce(r.subtotal_hours, 0.0) AS subtotal_hours,
       coalesce(s.source_hours, 0.0) AS source_hours,
       coalesce(r.subtotal_hours, 0.0) - coalesce(s.source_hours, 0.0) AS duplicated_hours
FROM rec r FULL JOIN src s USING (report, period)"""

DUPLICATE_RATE_KEYS_SQL = "WITH" + LINES_CTE + """,
keys AS (
  SELECT 'employee_no' AS kind, CAST(employee_no AS VARCHAR) AS value, rate_id
  FROM rates WHERE employee_no IS NOT NULL
  UNION ALL
  SELECT 'building_name', building || '|' || full_key, rate_id
  FROM rates WHERE building IS NOT NULL AND full_key IS NOT NULL
)
SELECT kind, value, count(*) AS entries, list_sort(list(rate_id)) AS rate_ids
FROM keys GROUP BY ALL HAVING count(*) >= 2"""

LATE_PUNCH_REPORT_SQL = "WITH" + PARSED_PUNCHES_CTE + """
SELECT period, building, count(*) AS late_records, sum(all_time) AS late_hours,
       CAST(max(date_diff('day', work_date, CAST(exported_at AS DATE))) AS INTEGER) AS max_lag_days
FROM located
WHERE check_ts IS NOT NULL AND exported_at > CAST(work_date + INTERVAL 7 DAY AS TIMESTAMP)
GROUP BY ALL"""

# The west details over the first export of every record: the same pipeline
# with the earliest export kept per punch_id.
_FIRST_DETAILS_CTE = WEST_DETAILS_CTE.replace(
    "ORDER BY exported_at DESC", "ORDER BY exported_at ASC")

CORRECTION_IMPACT_SQL = "WITH first_run AS (WITH" + _FIRST_DETAILS_CTE + """
  SELECT period, agency, coalesce(sum(payable), 0.0) AS payable
  FROM details WHERE agency IS NOT NULL GROUP BY ALL),
current_run AS (WITH""" + WEST_DETAILS_CTE + """
  SELECT period, agency, coalesce(sum(payable), 0.0) AS payable
  FROM details WHERE agency IS NOT NULL GROUP BY ALL),
corrected AS (WITH""" + PARSED_PUNCHES_CTE + """
  SELECT period, agency, count(*) AS corrected_records FROM located
  WHERE agency IS NOT NULL AND period IS NOT NULL
    AND punch_id IN (SELECT punch_id FROM punches GROUP BY punch_id
                     HAVING count(DISTINCT exported_at) >= 2)
  GROUP BY ALL),
keys AS (SELECT period, agency FROM first_run UNION SELECT period, agency FROM current_run
         UNION SELECT period, agency FROM corrected)
SELECT k.period, k.agency, coalesce(f.payable, 0.0) AS first_payable,
       coalesce(c.payable, 0.0) AS current_payable,
       coalesce(c.payable, 0.0) - coalesce(f.payable, 0.0) AS delta,
       coalesce(r.corrected_records, 0) AS corrected_records
FROM keys k
LEFT JOIN first_run f ON k.period = f.period AND k.agency = f.agency
LEFT JOIN current_run c ON k.period = c.period AND k.agency = c.agency
LEFT JOIN corrected r ON k.period = r.period AND k.agency = r.agency
WHERE abs(coalesce(c.payable, 0.0) - coalesce(f.payable, 0.0)) > 1e-6
   OR coalesce(r.corrected_records, 0) > 0"""
