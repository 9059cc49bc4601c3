"""Reference SQL (DuckDB dialect) for the gate jobs.  Shifts are found by
joining numbered taps instead of looking at neighbours in a window."""

from payweek.plans.west_sql import DAILY_HOURS_SQL

GATE_SHIFT_HOURS_SQL = """
WITH taps AS (
  SELECT DISTINCT tap_id, warehouse_no, employee_no, lower(direction) AS way, tapped_at FROM clock_taps
  WHERE employee_no IS NOT NULL AND lower(direction) IN ('in', 'out')
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY employee_no, warehouse_no ORDER BY tapped_at, way DESC, tap_id) AS n FROM taps
), kept AS (
  SELECT a.* EXCLUDE n, row_number() OVER (PARTITION BY a.employee_no, a.warehouse_no ORDER BY a.n) AS n
  FROM numbered a LEFT JOIN numbered b
    ON a.employee_no = b.employee_no AND a.warehouse_no = b.warehouse_no AND b.n = a.n - 1 AND a.way = b.way
       AND a.tapped_at < b.tapped_at + INTERVAL 120 SECOND
  WHERE b.tap_id IS NULL
), paired AS (
  SELECT coalesce(i.employee_no, o.employee_no) AS employee_no, coalesce(i.warehouse_no, o.warehouse_no) AS warehouse_no,
         CASE WHEN o.tap_id IS NULL THEN 'no_out' WHEN i.tap_id IS NULL THEN 'no_in' ELSE 'shift' END AS status,
         i.tap_id AS in_tap_id, o.tap_id AS out_tap_id, i.tapped_at AS in_at, o.tapped_at AS out_at
  FROM (SELECT * FROM kept WHERE way = 'in') i FULL JOIN (SELECT * FROM kept WHERE way = 'out') o
    ON i.employee_no = o.employee_no AND i.warehouse_no = o.warehouse_no AND o.n = i.n + 1
       AND o.tapped_at <= i.tapped_at + INTERVAL 16 HOUR
)
SELECT employee_no, warehouse_no, building, CAST(coalesce(in_at, out_at) AS DATE) AS work_date, status,
       in_tap_id, out_tap_id, in_at, out_at, epoch(out_at - in_at) / 3600 AS hours
FROM paired LEFT JOIN site_map USING (warehouse_no)
"""

OVERLAPPING_SHIFTS_SQL = f"""
WITH shifts AS (SELECT * FROM ({GATE_SHIFT_HOURS_SQL}) WHERE status = 'shift')
SELECT a.employee_no, a.in_tap_id AS first_in_tap_id, b.in_tap_id AS second_in_tap_id,
       a.building AS first_building, b.building AS second_building, b.in_at AS overlap_start,
       epoch(least(a.out_at, b.out_at) - b.in_at) / 3600 AS overlap_hours
FROM shifts a JOIN shifts b ON a.employee_no = b.employee_no AND a.in_tap_id <> b.in_tap_id
WHERE (a.in_at < b.in_at OR (a.in_at = b.in_at AND a.in_tap_id < b.in_tap_id)) AND b.in_at < a.out_at AND a.in_at < b.out_at
"""

BILLED_VS_CLOCKED_HOURS_SQL = f"""
WITH billed AS (
  SELECT employee_no, building, work_date, sum(hours) AS hours FROM ({DAILY_HOURS_SQL}) GROUP BY ALL
), clocked AS (
  SELECT employee_no, building, work_date, coalesce(sum(hours), 0) AS hours, count(*) FILTER (status <> 'shift') AS unpaired
  FROM ({GATE_SHIFT_HOURS_SQL}) WHERE building IS NOT NULL GROUP BY ALL
)
SELECT employee_no, building, work_date, coalesce(b.hours, 0) AS billed_hours, coalesce(c.hours, 0) AS clocked_hours,
       coalesce(unpaired, 0) AS unpaired_taps, coalesce(b.hours, 0) - coalesce(c.hours, 0) AS difference
FROM billed b FULL JOIN clocked c USING (employee_no, building, work_date)
WHERE building IN (SELECT building FROM site_map JOIN clock_taps USING (warehouse_no))
"""
