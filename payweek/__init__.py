"""payweek: weekly hours, overtime and staffing-agency billing on Apache Spark.

The library turns raw time-clock exports, weekly timesheets and an agency
pay-rate card into priced weekly invoices for many sites and weeks in one
Spark job.  Every calculation is a DataFrame transform built from Spark's own
expressions, so Catalyst prunes columns, pushes filters into the Parquet scan
and keeps the arithmetic inside whole-stage code generation.

Sub-packages:

* ``sources``    - declared-schema readers for the four input tables.
* ``functions``  - Column helpers: name keys, currency text, check-in time
                   parsing, cent rounding, overtime arithmetic.
* ``operators``  - reusable DataFrame -> DataFrame steps: current punches,
                   daily hours, day streaks, overtime rules, rate joins,
                   pricing, subtotals and report line numbering.
* ``plans``      - end-to-end jobs: the east, west and rounded invoices and the
                   reports built on them (spend, trends, audits, ingest, export).
* ``streaming``  - Structured Streaming jobs over punch and timesheet exports.
"""

__all__ = ["schemas", "session"]
