"""Session catalog helpers: databases, views and managed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def use_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create ``name`` if absent (at ``location`` when given) and make it current."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{where}")
    spark.catalog.setCurrentDatabase(name)


def list_databases(spark: SparkSession) -> DataFrame:
    return spark.sql("SHOW DATABASES")


def save_table(df: DataFrame, name: str, mode: str = "overwrite") -> None:
    """Save ``df`` as a managed table, replacing an earlier copy by default."""
    df.write.mode(mode).saveAsTable(name)


def read_named_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.read.table(name)


def sql_over_view(spark: SparkSession, df: DataFrame, view: str, query: str, **args) -> DataFrame:
    """Register ``df`` under ``view`` and run ``query`` (named ``:args`` allowed)."""
    df.createOrReplaceTempView(view)
    return spark.sql(query, args=args or None)
