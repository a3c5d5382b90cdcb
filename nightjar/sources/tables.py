"""Table scans.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet`` (a file or a folder
of part files). Scans are lazy: Catalyst prunes the columns each job uses and pushes its filters
into the Parquet reader. JDBC tables are read in parallel ranges of a numeric key.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 1,
) -> DataFrame:
    """Scan a database table; with a numeric ``partition_column`` it is read as parallel key ranges."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in properties.items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    return reader.load()


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).users`` scans ``users.parquet``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.dir, name)
        return self._cache[name]

    def find(self, name: str) -> DataFrame | None:
        """The table, or None where the folder does not hold it."""
        try:
            return self[name]
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def path(self, name: str) -> str:
        return table_path(self.dir, name)
