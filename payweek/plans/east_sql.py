"""Reference SQL (DuckDB dialect) for the east and rounded timesheet jobs.

Each constant states, over views named after the input tables, what the
matching job returns; the test suite runs it in DuckDB and compares.  Cent
rounding goes through the double's shortest text (``CAST(CAST(x AS VARCHAR)
AS DECIMAL(18,2))``), which rounds half up like the invoices do.
"""

LINES_CTE = """
lines AS (
  SELECT *, replace(lower(full_name), ' ', '') AS full_key,
         replace(lower(first_name || last_name), ' ', '') AS parts_key,
         CASE WHEN weekly_total <= 40 THEN weekly_total ELSE 40.0 END AS reg_hours,
         weekly_total - CASE WHEN weekly_total <= 40 THEN weekly_total ELSE 40.0 END AS ot_hours
  FROM timesheets
),
rates AS (
  SELECT *, replace(lower(full_name), ' ', '') AS full_key,
         CASE WHEN regexp_full_match(trim(replace(replace(pay_rate_text, '$', ''), ',', '')),
                                     '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
              THEN TRY_CAST(trim(replace(replace(pay_rate_text, '$', ''), ',', '')) AS DOUBLE)
         END AS pay
  FROM rate_card
),
derived AS (
  SELECT *, pay * 1.5 AS ot_pay,
         CAST(CAST(pay * (markup + 1.0) AS VARCHAR) AS DECIMAL(18,2)) AS bill_reg_cents,
         CAST(CAST((pay * 1.5) * (markup + 1.0) AS VARCHAR) AS DECIMAL(18,2)) AS bill_ot_cents
  FROM rates
)"""

EAST_DETAILS_CTE = LINES_CTE + """,
east AS (
  SELECT l.*, r.rate_id, r.department, r.position, r.updated_rate, r.ot_rate, r.markup,
         r.bill_reg, r.bill_ot, r.bonus_reg, r.bonus_ot,
         l.reg_hours * r.pay_rate + l.ot_hours * (r.pay_rate * 1.5) AS salary,
         l.reg_hours * r.bonus_reg + l.ot_hours * r.bonus_ot AS bonus,
         l.reg_hours * r.bill_reg + l.ot_hours * r.bill_ot
           + (l.reg_hours * r.bonus_reg + l.ot_hours * r.bonus_ot) AS payable
  FROM lines l LEFT JOIN rates r
    ON l.building = r.building AND l.full_key IS NOT DISTINCT FROM r.full_key
)"""

ROUNDED_DETAILS_CTE = LINES_CTE + """,
rounded AS (
  SELECT l.*, r.rate_id, r.department, r.position, r.pay, r.ot_pay, r.markup,
         r.bill_reg_cents, r.bill_ot_cents,
         l.reg_hours * r.pay + l.ot_hours * r.ot_pay AS salary,
         CAST(CAST(l.reg_hours * CAST(r.bill_reg_cents AS DOUBLE)
                   + l.ot_hours * CAST(r.bill_ot_cents AS DOUBLE) AS VARCHAR) AS DECIMAL(18,2)) AS bill
  FROM lines l LEFT JOIN derived r ON l.parts_key IS NOT DISTINCT FROM r.full_key
)"""

NAME_KEY_SQL = "WITH" + LINES_CTE + """
SELECT 'timesheet' AS source, line_id AS id, full_key, parts_key FROM lines
UNION ALL
SELECT 'rate', rate_id, full_key, NULL FROM rates"""

WEEKLY_OVERTIME_SPLIT_SQL = "WITH" + LINES_CTE + """
SELECT line_id, period, building, weekly_total, reg_hours, ot_hours FROM lines"""

JOIN_RATES_BY_NAME_SQL = "WITH" + EAST_DETAILS_CTE + "\nSELECT line_id, rate_id FROM east"

JOIN_RATES_BY_NAME_PARTS_SQL = "WITH" + ROUNDED_DETAILS_CTE + "\nSELECT line_id, rate_id FROM rounded"

EAST_PRICED_LINES_SQL = "WITH" + EAST_DETAILS_CTE + """
SELECT line_id, rate_id, department, position, reg_hours, ot_hours, updated_rate, ot_rate,
       markup, salary, bonus, payable FROM east"""

EAST_WEEKLY_INVOICE_SQL = "WITH" + EAST_DETAILS_CTE + """,
subtotals AS (
  SELECT period, building, agency,
         coalesce(sum(weekly_total), 0) AS weekly_total, coalesce(sum(reg_hours), 0) AS reg_hours,
         coalesce(sum(ot_hours), 0) AS ot_hours, coalesce(sum(salary), 0) AS salary,
         coalesce(sum(bonus), 0) AS bonus, coalesce(sum(payable), 0) AS payable
  FROM east WHERE agency IS NOT NULL GROUP BY ALL
),
report AS (
  SELECT period, building, 0 AS row_kind, agency, department, last_name, first_name,
         position, line_id, rate_id, weekly_total, reg_hours, ot_hours, updated_rate, ot_rate,
         markup, salary, bonus, payable, src_file, src_row FROM east
  UNION ALL
  SELECT period, building, 1, agency, NULL, NULL, NULL, NULL, NULL, NULL, weekly_total,
         reg_hours, ot_hours, NULL, NULL, NULL, salary, bonus, payable, NULL, NULL FROM subtotals
  UNION ALL
  SELECT r.period, r.building, 2, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
         coalesce(sum(s.weekly_total), 0), coalesce(sum(s.reg_hours), 0),
         coalesce(sum(s.ot_hours), 0), NULL, NULL, NULL, coalesce(sum(s.salary), 0),
         coalesce(sum(s.bonus), 0), coalesce(sum(s.payable), 0), NULL, NULL
  FROM (SELECT DISTINCT period, building FROM east) r
  LEFT JOIN subtotals s ON s.period = r.period AND s.building IS NOT DISTINCT FROM r.building
  GROUP BY r.period, r.building
)
SELECT period, building,
       CAST(row_number() OVER (PARTITION BY period, building ORDER BY row_kind = 2,
            agency COLLATE "binary" ASC NULLS LAST, department ASC NULLS LAST, row_kind,
            src_file NULLS LAST, src_row NULLS LAST, rate_id NULLS LAST) AS INTEGER) AS line_no,
       row_kind, agency, department, last_name, first_name, position, line_id, rate_id,
       weekly_total, reg_hours, ot_hours, updated_rate, ot_rate, markup, salary, bonus, payable
FROM report"""

RATES_IN_OTHER_BUILDING_SQL = "WITH" + EAST_DETAILS_CTE + """
SELECT e.line_id, e.building, e.full_key,
       list_sort(list_distinct(list(r.building))) AS other_buildings
FROM east e JOIN rates r
  ON e.full_key = r.full_key AND r.building IS NOT NULL
 AND r.building IS DISTINCT FROM e.building
WHERE e.rate_id IS NULL
GROUP BY e.line_id, e.building, e.full_key"""

PARSE_CURRENCY_SQL = "WITH" + LINES_CTE + """
SELECT rate_id, pay_rate_text, pay AS pay_from_text, pay IS NOT NULL AS parsed FROM rates"""

MARKED_UP_RATES_SQL = "WITH" + LINES_CTE + """
SELECT rate_id, pay, ot_pay, markup, bill_reg_cents, bill_ot_cents FROM derived"""

ROUNDED_BILL_LINES_SQL = "WITH" + ROUNDED_DETAILS_CTE + """
SELECT line_id, rate_id, department, position, reg_hours, ot_hours, pay, ot_pay, markup,
       bill_reg_cents, bill_ot_cents, salary, bill FROM rounded"""

BUILDING_SUBTOTALS_SQL = "WITH" + ROUNDED_DETAILS_CTE + """
SELECT period, building,
       coalesce(sum(weekly_total), 0) AS weekly_total, coalesce(sum(reg_hours), 0) AS reg_hours,
       coalesce(sum(ot_hours), 0) AS ot_hours, coalesce(sum(salary), 0) AS salary,
       CAST(coalesce(sum(bill), 0) AS DECIMAL(18,2)) AS bill
FROM rounded WHERE building IS NOT NULL GROUP BY ALL"""

ROUNDED_MARKUP_INVOICE_SQL = "WITH" + ROUNDED_DETAILS_CTE + """,
subtotals AS (
  SELECT period, building,
         coalesce(sum(weekly_total), 0) AS weekly_total, coalesce(sum(reg_hours), 0) AS reg_hours,
         coalesce(sum(ot_hours), 0) AS ot_hours, coalesce(sum(salary), 0) AS salary,
         CAST(coalesce(sum(bill), 0) AS DECIMAL(18,2)) AS bill
  FROM rounded WHERE building IS NOT NULL GROUP BY ALL
),
report AS (
  SELECT period, 0 AS row_kind, building, agency, last_name, first_name, department, position,
         line_id, rate_id, weekly_total, reg_hours, ot_hours, pay, ot_pay, markup,
         bill_reg_cents, bill_ot_cents, salary, bill, src_file, src_row FROM rounded
  UNION ALL
  SELECT period, 1, building, NULL, NULL, NULL, NULL, NULL, NULL, NULL, weekly_total, reg_hours,
         ot_hours, NULL, NULL, NULL, NULL, NULL, salary, bill, NULL, NULL FROM subtotals
  UNION ALL
  SELECT r.period, 2, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
         coalesce(sum(s.weekly_total), 0), coalesce(sum(s.reg_hours), 0),
         coalesce(sum(s.ot_hours), 0), NULL, NULL, NULL, NULL, NULL, coalesce(sum(s.salary), 0),
         CAST(coalesce(sum(s.bill), 0) AS DECIMAL(18,2)), NULL, NULL
  FROM (SELECT DISTINCT period FROM rounded) r LEFT JOIN subtotals s ON s.period = r.period
  GROUP BY r.period
)
SELECT period,
       CAST(row_number() OVER (PARTITION BY period ORDER BY row_kind = 2,
            building COLLATE "binary" ASC NULLS LAST, department ASC NULLS LAST, row_kind,
            src_file NULLS LAST, src_row NULLS LAST, rate_id NULLS LAST) AS INTEGER) AS line_no,
       row_kind, building, agency, last_name, first_name, department, position, line_id,
       rate_id, weekly_total, reg_hours, ot_hours, pay, ot_pay, markup, bill_reg_cents,
       bill_ot_cents, salary, bill
FROM report"""
