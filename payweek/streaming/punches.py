"""Structured Streaming over punch exports.

* ``dedup_stream``          - pass each distinct (punch_id, exported_at) once.
* ``LateQuarantineSink``    - set aside punches exported too long after
                              their work date and pass the others on.
* ``WeeklyHoursSink``       - keep worker-week hours current as exports
                              (and corrections) arrive, raising an alert the
                              first time a worker-week reaches 40 regular
                              hours.

The dedup keeps its state in Spark's checkpointed state store.  The hours
and the quarantine keep theirs in tables under the job folder, of which a
batch reads and rewrites only what it touches, so no executor ever holds the
records seen so far.  A replayed micro-batch rewrites the same files, so a
restart neither loses nor double-counts anything.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from payweek import schemas
from payweek.operators import hours as H
from payweek.operators import punches as P
from payweek.operators.partitions import filled, write_partitioned
from payweek.plans.kept_weeks import UNIT_BUCKETS, KeptWeeks, dated_batch, placed_batch
from payweek.scratch import RunTables
from payweek.session import job_dir, path_exists
from payweek.sources.tables import PayrollTables

# Columns of the overtime alerts (also when none has been raised yet).
ALERT_SCHEMA = ("period date, employee_no bigint, agency string, building string, "
                "group_name string, last_name string, first_name string, weekly_total double, "
                "reg_hours double, ot_hours double, alert_batch bigint")
LATE_SCHEMA = "punch_id bigint, exported_at timestamp_ntz, work_date date, lag_days int, all_time double"
ALERT_TABLE = ALERT_SCHEMA.replace("alert_batch", "epoch")


def read_table_stream(spark: SparkSession, base_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files of one table under ``base_dir``: files
    named ``<name>*.parquet``, and the part files of folders named so."""
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(os.path.join(base_dir, f"{name}*.parquet"))


def dedup_stream(punches: DataFrame) -> DataFrame:
    """Pass each distinct export (punch_id, exported_at) once, however late
    its file arrives.  There is no watermark, which would drop first-time
    exports older than it; the keys seen stay in the RocksDB state store."""
    return punches.dropDuplicates(["punch_id", "exported_at"])


def is_late(lag_days: int) -> F.Column:
    """Exported later than ``lag_days`` after the work date; false without a valid check time."""
    return F.coalesce(F.col("exported_at") > F.to_timestamp_ntz(F.date_add("work_date", lag_days)), F.lit(False))


def plan_adaptively(batch: DataFrame) -> SparkSession:
    """The session of a micro-batch.  Spark turns adaptive planning off for
    streams, as their own state must not be dealt anew; the queries of a sink
    hold none."""
    batch.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
    return batch.sparkSession


class LateQuarantineSink:
    """foreachBatch sink that sets late exports aside under ``late``, each
    once, and keeps the worker-week hours of all others under ``hours``.  One
    pass over a batch tells them apart.  Each batch has its own folder of late
    exports, which a repeated batch writes again."""

    def __init__(self, root: str, site_map: DataFrame, lag_days: int):
        self.late, self.lag_days = os.path.join(root, "late"), lag_days
        self.hours = WeeklyHoursSink(os.path.join(root, "hours"), site_map)

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        spark = plan_adaptively(batch)
        run = RunTables(spark, "late-quarantine")
        dated = dated_batch(batch, run, self.hours.buckets, F.when(is_late(self.lag_days), F.col("exported_at")))
        lag = F.date_diff(F.to_date("exported_at"), F.col("work_date")).cast("int").alias("lag_days")
        late = dated.where("apart is not null").select("punch_id", "exported_at", "work_date", lag, "all_time")
        if path_exists(spark, self.late):
            seen = spark.read.schema(f"{LATE_SCHEMA}, epoch long").parquet(self.late).where(F.col("epoch") < epoch)
            late = late.join(seen.select("punch_id", "exported_at"), ["punch_id", "exported_at"], "left_anti")
        late.write.mode("overwrite").parquet(os.path.join(self.late, f"epoch={epoch}"))
        self.hours.apply(dated.where("apart is null").drop("apart"), run, epoch)


def run_file_stream(query_df: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Run an append-mode stream into a Parquet sink until the available
    input is consumed.  The sink's commit log makes output exactly-once."""
    q = (query_df.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start(out_dir))
    q.awaitTermination()


class WeeklyHoursSink:
    """foreachBatch sink keeping the worker-week hours table current.

    Beside the kept tables, ``alerts`` under ``root`` holds the first time a
    worker-week reached 40 regular hours.  Each batch reads and rewrites only
    the units it touches; a replayed batch leaves the same tables."""

    def __init__(self, root: str, site_map: DataFrame, buckets: int = UNIT_BUCKETS):
        self.kept, self.buckets = KeptWeeks(root, site_map, buckets), buckets
        self.alerts, self.places = os.path.join(root, "alerts"), os.path.join(root, "places")

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        run = RunTables(plan_adaptively(batch), "weekly-hours")
        self.apply(dated_batch(batch, run, self.buckets), run, epoch)

    def apply(self, dated: DataFrame, run: RunTables, epoch: int) -> None:
        """Bring the tables up to date with a ``dated_batch`` of the run."""
        latest, places = placed_batch(dated, self.places, run)
        update = self.kept.prepare(latest, run)
        self._alert(dated.sparkSession, update.weeks, epoch)
        self.kept.store(update)
        # The index goes last: a batch that was stopped before is applied whole again.
        write_partitioned(places, self.places, ["id_bucket"], dealt=True)
        run.drop("batch", "new-places")

    def _alert(self, spark: SparkSession, weeks: DataFrame, epoch: int) -> None:
        reached = weeks.where(F.col("reg_hours") >= 40.0)
        if path_exists(spark, self.alerts):
            # A repeated batch raises its own alerts again.
            seen = spark.read.schema(ALERT_TABLE).parquet(self.alerts).where(F.col("epoch") != epoch)
            reached = reached.join(seen.select(*H.WORKER_KEY), H.WORKER_KEY, "left_anti")
        (reached.select(*H.WORKER_KEY, "weekly_total", "reg_hours", "ot_hours",
                        F.lit(epoch).cast("long").alias("epoch"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("epoch").parquet(self.alerts))


def run_weekly_hours_stream(spark: SparkSession, punches: DataFrame, site_map: DataFrame,
                            root: str, buckets: int = UNIT_BUCKETS) -> None:
    """Run the weekly-hours stream over the available exports."""
    q = (punches.writeStream
         .option("checkpointLocation", os.path.join(root, "checkpoint"))
         .foreachBatch(WeeklyHoursSink(root, site_map, buckets))
         .trigger(availableNow=True).start())
    q.awaitTermination()


# ---- jobs over a folder of tables ----------------------------------------

def _stream_root(spark: SparkSession, job: str, base_dir: str) -> str:
    return job_dir(spark, job, base_dir)


def run_punch_stream_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the punch exports once through the dedup and return the sink."""
    root = _stream_root(spark, "punch_stream_dedup", base_dir)
    out = os.path.join(root, "out")
    stream = dedup_stream(read_table_stream(spark, base_dir, "punches"))
    run_file_stream(stream, out, os.path.join(root, "checkpoint"))
    cols = ["punch_id", "exported_at"] + [c for c in P.PUNCH_COLUMNS
                                          if c not in ("punch_id", "exported_at")]
    return spark.read.parquet(out).select(*cols)


def run_punch_stream_late_quarantine(spark: SparkSession, base_dir: str,
                                     lag_days: int = 14) -> DataFrame:
    """Stream punch exports, set late ones aside and keep the worker-week hours
    of the others current; returns the quarantine."""
    root = _stream_root(spark, "punch_stream_late_quarantine", base_dir)
    sink = LateQuarantineSink(root, PayrollTables(spark, base_dir).site_map, lag_days)
    q = (read_table_stream(spark, base_dir, "punches").writeStream
         .option("checkpointLocation", os.path.join(root, "checkpoint"))
         .foreachBatch(sink).trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.schema(LATE_SCHEMA).parquet(os.path.join(root, "late", "*"))


def _weekly_stream_root(spark: SparkSession, base_dir: str) -> str:
    root = _stream_root(spark, "punch_stream_weekly_hours", base_dir)
    run_weekly_hours_stream(spark, read_table_stream(spark, base_dir, "punches"),
                            PayrollTables(spark, base_dir).site_map, root)
    return root


def run_punch_stream_weekly_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream punch exports into the worker-week hours table and return it."""
    root = _weekly_stream_root(spark, base_dir)
    return filled(spark.read.parquet(os.path.join(root, "weekly_hours"))).select(
        *H.WORKER_KEY, "weekly_total", "reg_hours", "ot_hours")


def run_punch_stream_overtime_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream punch exports and return the 40-regular-hour alerts raised."""
    root = _weekly_stream_root(spark, base_dir)
    alerts = os.path.join(root, "alerts")
    if not path_exists(spark, alerts):
        return spark.createDataFrame([], ALERT_SCHEMA)
    return spark.read.schema(ALERT_TABLE).parquet(alerts).select(
        *H.WORKER_KEY, "weekly_total", "reg_hours", "ot_hours",
        F.col("epoch").cast("long").alias("alert_batch"))
