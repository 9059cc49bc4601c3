"""Structured Streaming over timesheet workbooks: weekly regular and
overtime hours per building and agency, kept current as workbooks arrive."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from payweek.operators.pricing import timesheet_lines
from payweek.session import job_dir
from payweek.streaming.punches import read_table_stream


def agency_totals(lines: DataFrame) -> DataFrame:
    """Lines, regular and overtime hours per period, building and agency
    (null building or agency are their own groups)."""
    return (timesheet_lines(lines).groupBy("period", "building", "agency")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.coalesce(F.sum("reg_hours"), F.lit(0.0)).alias("reg_hours"),
                 F.coalesce(F.sum("ot_hours"), F.lit(0.0)).alias("ot_hours")))


def replace_table(path: str):
    """foreachBatch writer replacing a small result table with the batch."""
    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def run_timesheet_stream_agency_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream timesheet workbooks into per-building, per-agency weekly totals.

    The file source's checkpoint records every workbook taken, and the
    aggregation state is checkpointed with it, so each workbook counts once
    across restarts; each batch rewrites the (small) totals table whole."""
    root = job_dir(spark, "timesheet_stream_agency_totals", base_dir)
    out = os.path.join(root, "totals")
    q = (agency_totals(read_table_stream(spark, base_dir, "timesheets"))
         .writeStream.outputMode("complete")
         .option("checkpointLocation", os.path.join(root, "checkpoint"))
         .foreachBatch(replace_table(out))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(out)
