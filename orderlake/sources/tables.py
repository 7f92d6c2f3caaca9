"""Readers of the Parquet tables the jobs consume.

Every table lives as ``<tables_dir>/<name>.parquet``. Readers return lazy
DataFrames, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDER_EXPORT_LINES = "order_export_lines"
EXPORT_FILES = "export_files"
CUSTOMER_ROSTER = "customer_roster"
PRODUCT_CATALOG = "product_catalog"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def spread_partitions(df: DataFrame) -> DataFrame:
    """Round-robin an input that has fewer partitions than the cluster has
    task slots (a single large file with one row group, say), so the
    line-by-line parsing after it runs in parallel. Inputs that already
    have enough partitions, as any large table does, are left as they are.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``export_file, line_no, line``: one row per physical line of an export."""
    return spread_partitions(read_table(spark, tables_dir, ORDER_EXPORT_LINES))


def export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The senders' manifest: ``export_file, channel, sender, exported_at, received_at``."""
    return read_table(spark, tables_dir, EXPORT_FILES)


def customer_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CUSTOMER_ROSTER)


def product_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PRODUCT_CATALOG)
