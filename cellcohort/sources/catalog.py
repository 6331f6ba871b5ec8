"""The five warehouse tables as managed tables of a Spark catalog namespace.

``create_warehouse`` creates the namespace and the five typed Parquet tables
if they are absent; ``append`` adds rows matching columns by name;
``read_warehouse`` scans them by name. The table location is the folder the
caller gives (shared storage on a cluster), so the tables outlive the
session and any executor.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcohort.schema import WAREHOUSE_TABLES, ddl


def create_warehouse(spark: SparkSession, database: str, location: str) -> None:
    """Create ``database`` and its five tables under ``location`` unless they exist."""
    root = location.rstrip("/")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{root}'")
    for table in WAREHOUSE_TABLES:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` ({ddl(table)}) USING parquet "
            f"LOCATION '{root}/{table}'"
        )


def append(df: DataFrame, database: str, table: str) -> None:
    """Append ``df`` to ``database.table``, binding columns by name and casting to the declared types."""
    columns = [F.col(c).cast(t).alias(c) for c, t in WAREHOUSE_TABLES[table]]
    df.select(*columns).write.insertInto(f"`{database}`.`{table}`")


def append_all(tables: Mapping[str, DataFrame], database: str) -> None:
    """Append each table of ``tables`` to the table of the same name."""
    for table, df in tables.items():
        append(df, database, table)


def read_warehouse(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """The five tables of ``database``, by name."""
    return {table: spark.table(f"`{database}`.`{table}`") for table in WAREHOUSE_TABLES}
