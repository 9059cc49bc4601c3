"""Declared-schema readers for the payroll tables.

Each table is read with its declared ``StructType`` instead of schema
inference, so a file whose column types drift fails loudly at the scan, and
Catalyst can prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from payweek import schemas


def table_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(base_dir, f"{name}.{fmt}")


def read_table(spark: SparkSession, base_dir: str, name: str,
               fmt: str = "parquet") -> DataFrame:
    """Read one of the payroll tables (punches, timesheets, rate_card,
    site_map, clock_taps) stored as ``<base_dir>/<name>.<fmt>``."""
    schema = schemas.TABLES[name]
    reader = spark.read.schema(schema)
    path = table_path(base_dir, name, fmt)
    if fmt == "csv":
        return reader.option("header", "true").csv(path)
    return reader.format(fmt).load(path)


class PayrollTables:
    """Lazily loaded inputs of one base folder."""

    def __init__(self, spark: SparkSession, base_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.base_dir = base_dir
        self.fmt = fmt

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name, self.fmt)

    @property
    def punches(self) -> DataFrame:
        return self._read("punches")

    @property
    def timesheets(self) -> DataFrame:
        return self._read("timesheets")

    @property
    def rate_card(self) -> DataFrame:
        return self._read("rate_card")

    @property
    def site_map(self) -> DataFrame:
        return self._read("site_map")

    @property
    def clock_taps(self) -> DataFrame:
        return self._read("clock_taps")
