"""Reference SQL (DuckDB dialect) for the loading jobs.

Each constant states what the matching job returns, over views named after
the input tables.  The incremental rebill has no constant: its law (state
before plus changes equals a full recompute) is checked in the tests.
"""

from payweek.plans.east_sql import LINES_CTE
from payweek.plans.west_sql import PARSED_PUNCHES_CTE

PUNCH_INGEST_SQL = "WITH" + PARSED_PUNCHES_CTE + """
SELECT punch_id, period, work_date, check_ts, warehouse_no, building, group_name, employee_no,
       agency, lower(last_name) AS last_name, lower(first_name) AS first_name,
       all_time AS hours, src_file, src_row, exported_at
FROM located WHERE check_ts IS NOT NULL"""

TIMESHEET_INGEST_SQL = "WITH" + LINES_CTE + """
SELECT line_id, period, building, agency, last_name, first_name, full_name, full_key,
       parts_key, weekly_total, reg_hours, ot_hours,
       CASE WHEN building IS NULL THEN 'no_building'
            WHEN weekly_total IS NULL THEN 'no_total'
            WHEN full_key IS NULL THEN 'no_name'
            WHEN EXISTS (SELECT 1 FROM timesheets e
                         WHERE e.src_file = l.src_file AND e.src_row < l.src_row
                           AND e.building IS NOT DISTINCT FROM l.building
                           AND e.agency IS NOT DISTINCT FROM l.agency
                           AND e.last_name IS NOT DISTINCT FROM l.last_name
                           AND e.first_name IS NOT DISTINCT FROM l.first_name
                           AND e.full_name IS NOT DISTINCT FROM l.full_name
                           AND e.weekly_total IS NOT DISTINCT FROM l.weekly_total)
              THEN 'repeated' END AS issue,
       src_file, src_row
FROM lines l"""

RATE_CARD_INGEST_SQL = "WITH" + LINES_CTE + """
SELECT rate_id, employee_no, building, full_key, pay AS pay_from_text,
       bill_reg_cents, bill_ot_cents,
       CASE WHEN pay IS NULL THEN 'bad_pay_text'
            WHEN markup IS NULL THEN 'no_markup'
            WHEN bill_reg IS NULL OR bill_ot IS NULL THEN 'no_bill_rate'
            WHEN full_key IS NULL THEN 'no_name' END AS issue
FROM derived"""

PUNCH_CORRECTION_UPSERT_SQL = """
SELECT punch_id, min(exported_at) AS first_exported_at, max(exported_at) AS last_exported_at,
       arg_min_null(CASE WHEN isnan(all_time) THEN NULL ELSE all_time END, exported_at) AS first_hours,
       arg_max_null(CASE WHEN isnan(all_time) THEN NULL ELSE all_time END, exported_at) AS last_hours,
       count(DISTINCT exported_at) AS versions
FROM punches GROUP BY punch_id HAVING count(DISTINCT exported_at) >= 2"""
