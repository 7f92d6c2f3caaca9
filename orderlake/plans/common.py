"""Shared inputs of the jobs: clean orders and current orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import ingest, versions
from orderlake.operators.ingest import ORDER_FIELDS
from orderlake.sources import tables


def clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.clean_orders(tables.export_lines(spark, tables_dir))


def current(spark: SparkSession, tables_dir: str, *fields: str) -> DataFrame:
    """Current orders: the latest version of every order, with ``id_pedido`` and
    the order fields named (all, if none is)."""
    rows, manifest = clean(spark, tables_dir), tables.export_files(spark, tables_dir)
    return versions.latest_order_state(rows, manifest, fields or ORDER_FIELDS[1:])
