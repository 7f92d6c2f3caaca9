"""Jobs that keep stored tables: the nightly load and the erasure of old customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import customers, erasure, nightly
from orderlake.plans.common import current
from orderlake.plans.sqlbase import with_views
from orderlake.session import stable_table_dir
from orderlake.sources import tables
from orderlake.sources.snapshots import publish_snapshot, read_snapshot


def publish_sales_tables(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Publish clean orders, rejected lines, current orders and the freight report
    together, and return the account of every export file's lines. Without ``table_path``
    they lie below the session's shared folder, at a path fixed by the input folder."""
    path = table_path or stable_table_dir(spark, "sales_tables", tables_dir)
    return nightly.publish_sales_tables(spark, path, tables.export_lines(spark, tables_dir), tables.export_files(spark, tables_dir))


def erase_expired_customers(spark: SparkSession, tables_dir: str, days: int = 365, table_path: str | None = None) -> DataFrame:
    """Write the export lines (``lines``) and the roster (``roster``) without the identity
    of customers whose last order is over ``days`` old, and return the lines.

    The freight report over the new lines is the same. To finish the erasure, delete the
    input and the snapshots before this one. The list of expired customers is never
    stored; it is worked out for each of the two tables."""
    path = table_path or stable_table_dir(spark, "erased_customers", tables_dir)
    summary = customers.customer_order_summary(current(spark, tables_dir, "data_pedido", "id_cliente", "status_entrega", "valor_frete"))
    expired = customers.inactive_customers(summary, days).where("id_cliente <> ''").select("id_cliente")
    publish_snapshot(
        spark, path,
        lines=erasure.erase_customers(tables.export_lines(spark, tables_dir), expired),
        roster=erasure.roster_without(tables.customer_roster(spark, tables_dir), expired),
    )
    return read_snapshot(spark, path, "lines")


PUBLISH_SALES_TABLES_SQL = with_views(
    """WITH places AS (SELECT export_file, count(*) AS n FROM order_versions WHERE version = versions GROUP BY 1)
    SELECT export_file, count(*) AS lines, count(*) FILTER (outcome = 'kept') AS clean,
      count(*) FILTER (outcome IN ('short', 'bad_date', 'bad_amount')) AS rejected,
      count(*) FILTER (outcome IN ('blank', 'header')) AS skipped, coalesce(any_value(n), 0) AS current_orders
    FROM classified_lines LEFT JOIN places USING (export_file) GROUP BY 1""",
    "order_versions",
)
