"""Tables of which single partitions are read and replaced."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str], dealt: bool = False) -> None:
    """Overwrite only the partitions present in ``df``.  Rows already ``dealt``
    by partition are written from where they are."""
    _write(df, path, partition_cols, dealt, "dynamic")


def write_whole(df: DataFrame, path: str, partition_cols: list[str], dealt: bool = False) -> None:
    """Replace the whole table, partitions that have no rows any more too."""
    _write(df, path, partition_cols, dealt, "static")


def _write(df: DataFrame, path: str, partition_cols: list[str], dealt: bool, overwrite: str) -> None:
    rows = df if dealt else df.hint("rebalance", *partition_cols)
    rows.write.mode("overwrite").option("partitionOverwriteMode", overwrite).partitionBy(*partition_cols).parquet(path)


def replace_units(df: DataFrame, units: DataFrame, path: str) -> None:
    """Replace the partitions named in ``units``.  One without rows in ``df``
    gets a blank row instead, so that its old rows go; ``filled`` hides it."""
    keys = units.columns
    blank = units.distinct().join(df.select(*keys), keys, "left_anti")
    write_partitioned(df.unionByName(blank, allowMissingColumns=True), path, keys)


def filled(table: DataFrame) -> DataFrame:
    """Worker-weeks of a table written by ``replace_units``; each has a badge number."""
    return table.where(F.col("employee_no").isNotNull())


def only_partitions(table: DataFrame, units: DataFrame) -> DataFrame:
    """Rows of the partitions named in ``units`` (one or two partition columns).

    The names, at most one for each partition, become a filter of the scan, so
    the other partitions' files are never opened."""
    first, *second = units.columns
    groups: dict = {}
    for unit in units.distinct().collect():
        groups.setdefault(unit[0], []).append(unit[-1])
    alike: dict = {}  # first values with the same second ones share a test
    for value, others in groups.items():
        alike.setdefault(tuple(sorted(others)) if second else (), []).append(value)
    tests = [F.col(first).isin(values) & (F.col(second[0]).isin(list(others)) if second else F.lit(True)) for others, values in alike.items()]
    return table.where(reduce(lambda a, b: a | b, tests, F.lit(False)))
