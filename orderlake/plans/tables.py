"""Jobs that publish clean orders as tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import tables as t
from orderlake.plans.common import clean
from orderlake.plans.sqlbase import with_views
from orderlake.session import stable_table_dir


def write_clean_orders_partitioned(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Publish clean orders as Parquet partitioned by order month; returns the
    table read back. Without ``table_path`` the table lives below the
    session's shared folder, at a path fixed by the input folder."""
    path = table_path or stable_table_dir(spark, "clean_orders_by_month", tables_dir)
    return t.write_clean_orders_partitioned(clean(spark, tables_dir), path)


def publish_clean_orders(spark: SparkSession, tables_dir: str, table_path: str) -> DataFrame:
    """Write the clean order table partitioned by export date (the table
    that :func:`reprocess_export_window` repairs); returns it read back."""
    from orderlake.sources import tables as src

    t.write_clean_order_table(src.export_lines(spark, tables_dir), src.export_files(spark, tables_dir), table_path)
    return spark.read.parquet(table_path)


def reprocess_export_window(
    spark: SparkSession, tables_dir: str, table_path: str, start: dt.datetime, end: dt.datetime, staging_path: str
) -> DataFrame:
    """Backfill the files exported in ``[start, end)`` into an existing clean
    order table (see :func:`orderlake.operators.tables.reprocess_export_window`)."""
    from orderlake.sources import tables as src

    return t.reprocess_export_window(
        spark, src.export_lines(spark, tables_dir), src.export_files(spark, tables_dir), table_path, start, end, staging_path
    )


WRITE_CLEAN_ORDERS_PARTITIONED_SQL = with_views(
    "SELECT *, strftime(data_pedido, '%Y-%m') AS order_month FROM clean_orders", "clean_orders"
)
