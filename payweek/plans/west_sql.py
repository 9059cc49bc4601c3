"""Reference SQL (DuckDB dialect) for the west hours and invoice jobs.

Each constant states, over views named after the input tables, what the
matching job returns; the test suite runs it in DuckDB and compares.  The SQL
is written independently of the Spark code (row_number islands instead of
lag-based run starts, strptime instead of regex parts) so that the two check
each other.
"""

# Check time text to timestamp: ISO seconds or US 12-hour minutes, else null.
CHECK_TS_EXPR = """CASE
      WHEN regexp_full_match(trim(check_time), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        THEN try_strptime(trim(check_time), '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(trim(check_time), '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2} (AM|PM)')
        THEN try_strptime(trim(check_time), '%m/%d/%Y %I:%M %p')
    END"""

CURRENT_PUNCHES_CTE = """
current_punches AS (
  SELECT punch_id, src_file, src_row, warehouse_no, group_name, employee_no, agency,
         last_name, first_name, check_time,
         CASE WHEN isnan(all_time) THEN NULL ELSE all_time END AS all_time, exported_at
  FROM punches
  QUALIFY row_number() OVER (PARTITION BY punch_id ORDER BY exported_at DESC) = 1
)"""

PARSED_PUNCHES_CTE = CURRENT_PUNCHES_CTE + """,
parsed AS (
  SELECT *, """ + CHECK_TS_EXPR + """ AS check_ts
  FROM current_punches
),
located AS (
  SELECT p.*, CAST(p.check_ts AS DATE) AS work_date,
         CAST(date_trunc('week', CAST(p.check_ts AS DATE)) AS DATE) AS period,
         s.building, s.region
  FROM parsed p LEFT JOIN site_map s ON p.warehouse_no = s.warehouse_no
),
usable AS (
  SELECT period, employee_no, agency, building, group_name,
         lower(last_name) AS last_name, lower(first_name) AS first_name,
         work_date, all_time AS hours
  FROM located
  WHERE check_ts IS NOT NULL AND building IS NOT NULL AND employee_no IS NOT NULL
    AND agency IS NOT NULL AND group_name IS NOT NULL
    AND last_name IS NOT NULL AND first_name IS NOT NULL
)"""

KEY = "period, employee_no, agency, building, group_name, last_name, first_name"

DAILY_CTE = PARSED_PUNCHES_CTE + f""",
daily AS (
  SELECT {KEY}, work_date, coalesce(sum(hours), 0.0) AS hours, count(*) AS records
  FROM usable GROUP BY ALL
),
worked AS (
  SELECT *, date_diff('day', period, work_date)
            - row_number() OVER (PARTITION BY {KEY} ORDER BY work_date) AS island
  FROM daily WHERE hours > 0
),
streaks AS (
  SELECT d.*, coalesce(CAST(w.streak AS INTEGER), 0) AS streak
  FROM daily d LEFT JOIN (
    SELECT {KEY}, work_date,
           row_number() OVER (PARTITION BY {KEY}, island ORDER BY work_date) AS streak
    FROM worked) w USING ({KEY}, work_date)
),
split AS (
  SELECT *,
    CASE WHEN streak = 0 THEN 0.0 WHEN streak >= 7 THEN 0.0 ELSE least(hours, 8.0) END AS reg,
    CASE WHEN streak = 0 THEN 0.0 WHEN streak >= 7 THEN hours ELSE greatest(hours - 8.0, 0.0) END AS ot
  FROM streaks
),
weeks AS (
  SELECT {KEY}, sum(hours) AS weekly_total,
         least(sum(reg), 40.0) AS reg_hours,
         sum(ot) + greatest(sum(reg) - 40.0, 0.0) AS ot_hours
  FROM split GROUP BY ALL
  HAVING abs(sum(hours)) > 1e-9
)"""

CURRENT_PUNCHES_SQL = "WITH" + CURRENT_PUNCHES_CTE + "\nSELECT * FROM current_punches"

PARSE_CHECK_TIME_SQL = "WITH" + PARSED_PUNCHES_CTE + """
SELECT punch_id, check_ts, work_date, period, check_ts IS NOT NULL AS valid FROM located"""

SITE_CODE_LOOKUP_SQL = "WITH" + PARSED_PUNCHES_CTE + """
SELECT punch_id, warehouse_no, building, region FROM located"""

UNBILLABLE_PUNCHES_SQL = "WITH" + PARSED_PUNCHES_CTE + """
SELECT punch_id, src_file, src_row, reason, all_time FROM (
  SELECT *, CASE
      WHEN check_ts IS NULL THEN 'bad_time'
      WHEN building IS NULL THEN 'no_building'
      WHEN employee_no IS NULL THEN 'no_employee'
      WHEN agency IS NULL THEN 'no_agency'
      WHEN group_name IS NULL THEN 'no_group'
      WHEN last_name IS NULL OR first_name IS NULL THEN 'no_name' END AS reason
  FROM located) WHERE reason IS NOT NULL"""

DAILY_HOURS_SQL = "WITH" + DAILY_CTE + "\nSELECT * FROM daily"

CONSECUTIVE_DAY_STREAK_SQL = "WITH" + DAILY_CTE + f"""
SELECT {KEY}, work_date, hours, streak FROM streaks"""

DAILY_OVERTIME_SPLIT_SQL = "WITH" + DAILY_CTE + f"""
SELECT {KEY}, work_date, streak, reg, ot FROM split"""

WEST_WEEKLY_HOURS_SQL = "WITH" + DAILY_CTE + "\nSELECT * FROM weeks"

HOURS_BY_DAY_PIVOT_SQL = "WITH" + DAILY_CTE + f""",
wide AS (
  SELECT {KEY},
    {", ".join(f"coalesce(sum(hours) FILTER (WHERE date_diff('day', period, work_date) = {i}), 0.0) AS d{i + 1}" for i in range(7))}
  FROM daily GROUP BY ALL
)
SELECT *, d1 + d2 + d3 + d4 + d5 + d6 + d7 AS weekly_total FROM wide"""

SEVENTH_DAY_WORKERS_SQL = "WITH" + DAILY_CTE + f"""
SELECT {KEY}, work_date AS seventh_day_date, hours AS seventh_day_hours
FROM split WHERE streak = 7"""

ZERO_WEEKS_DROPPED_SQL = "WITH" + DAILY_CTE + f"""
SELECT {KEY}, sum(records) AS records, sum(abs(hours)) AS gross_hours
FROM daily GROUP BY ALL HAVING abs(sum(hours)) <= 1e-9"""

NEGATIVE_HOUR_WEEKS_SQL = "WITH" + DAILY_CTE + f"""
SELECT w.period, w.employee_no, w.agency, w.building, w.group_name, w.last_name,
       w.first_name, w.weekly_total, w.weekly_total - (w.reg_hours + w.ot_hours) AS gap,
       (SELECT count(*) FROM daily d
        WHERE d.period = w.period AND d.employee_no = w.employee_no AND d.agency = w.agency
          AND d.building = w.building AND d.group_name = w.group_name
          AND d.last_name = w.last_name AND d.first_name = w.first_name AND d.hours < 0)
         AS negative_days
FROM weeks w WHERE abs(w.weekly_total - (w.reg_hours + w.ot_hours)) > 1e-9"""

WORKERS_SPLIT_ACROSS_KEYS_SQL = "WITH" + DAILY_CTE + """
SELECT period, employee_no, count(*) AS keys, sum(weekly_total) AS weekly_total,
       sum(reg_hours) AS reg_hours, sum(ot_hours) AS ot_hours,
       greatest(sum(weekly_total) - 40.0, 0.0) AS pooled_ot
FROM weeks GROUP BY ALL HAVING count(*) >= 2"""

JOIN_RATES_BY_EMPLOYEE_SQL = "WITH" + DAILY_CTE + f"""
SELECT w.period, w.employee_no, w.agency, w.building, w.group_name, w.last_name,
       w.first_name, r.rate_id
FROM weeks w LEFT JOIN rate_card r ON w.employee_no = r.employee_no"""

WEST_DETAILS_CTE = DAILY_CTE + """,
details AS (
  SELECT w.*, r.rate_id, r.department, r.position, r.updated_rate,
         r.updated_rate * 1.5 AS ot_rate, r.markup, r.bill_reg, r.bill_ot, r.bonus_reg, r.bonus_ot,
         w.reg_hours * r.pay_rate + w.ot_hours * (r.pay_rate * 1.5) AS salary,
         w.reg_hours * r.bonus_reg + w.ot_hours * r.bonus_ot AS bonus,
         w.reg_hours * r.bill_reg + w.ot_hours * r.bill_ot
           + (w.reg_hours * r.bonus_reg + w.ot_hours * r.bonus_ot) AS payable
  FROM weeks w LEFT JOIN rate_card r ON w.employee_no = r.employee_no
),
subtotals AS (
  SELECT period, agency,
         coalesce(sum(weekly_total), 0) AS weekly_total, coalesce(sum(reg_hours), 0) AS reg_hours,
         coalesce(sum(ot_hours), 0) AS ot_hours, coalesce(sum(salary), 0) AS salary,
         coalesce(sum(bonus), 0) AS bonus, coalesce(sum(payable), 0) AS payable
  FROM details WHERE agency IS NOT NULL GROUP BY ALL
)"""

AGENCY_SUBTOTALS_SQL = "WITH" + WEST_DETAILS_CTE + "\nSELECT * FROM subtotals"

GRAND_TOTAL_SQL = "WITH" + WEST_DETAILS_CTE + """
SELECT period, sum(weekly_total) AS weekly_total, sum(reg_hours) AS reg_hours,
       sum(ot_hours) AS ot_hours, sum(salary) AS salary, sum(bonus) AS bonus,
       sum(payable) AS payable
FROM subtotals GROUP BY period"""

WEST_DAILY_INVOICE_SQL = "WITH" + WEST_DETAILS_CTE + """,
report AS (
  SELECT period, 0 AS row_kind, building, department, agency, last_name, first_name,
         position, employee_no, group_name, rate_id, weekly_total, reg_hours, ot_hours,
         updated_rate, ot_rate, markup, salary, bonus, payable FROM details
  UNION ALL
  SELECT period, 1, NULL, NULL, agency, NULL, NULL, NULL, NULL, NULL, NULL, weekly_total,
         reg_hours, ot_hours, NULL, NULL, NULL, salary, bonus, payable FROM subtotals
  UNION ALL
  SELECT r.period, 2, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
         coalesce(sum(s.weekly_total), 0), coalesce(sum(s.reg_hours), 0),
         coalesce(sum(s.ot_hours), 0), NULL, NULL, NULL, coalesce(sum(s.salary), 0),
         coalesce(sum(s.bonus), 0), coalesce(sum(s.payable), 0)
  FROM (SELECT DISTINCT period FROM details) r LEFT JOIN subtotals s ON s.period = r.period
  GROUP BY r.period
)
SELECT period,
       CAST(row_number() OVER (PARTITION BY period ORDER BY row_kind = 2,
            agency COLLATE "binary" ASC NULLS LAST, department ASC NULLS LAST, row_kind,
            building, group_name, employee_no, last_name, first_name, rate_id NULLS LAST)
            AS INTEGER) AS line_no,
       row_kind, building, department, agency, last_name, first_name, position, employee_no,
       group_name, rate_id, weekly_total, reg_hours, ot_hours, updated_rate, ot_rate, markup,
       salary, bonus, payable
FROM report"""
