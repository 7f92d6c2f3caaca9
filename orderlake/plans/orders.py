"""Jobs over order versions and current orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.parse import utc_date
from orderlake.operators import analytics, ingest, versions
from orderlake.operators.reports import CANCELLED, DELIVERED, rounded_sum
from orderlake.plans.common import clean, current
from orderlake.plans.sqlbase import with_views
from orderlake.sources import tables


def latest_order_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order at its latest exported version (current orders)."""
    return current(spark, tables_dir)


def order_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every exported version of each order with the status before it."""
    return versions.order_status_history(clean(spark, tables_dir), tables.export_files(spark, tables_dir))


def order_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How orders move between statuses from one export to the next."""
    return versions.order_status_transitions(order_status_history(spark, tables_dir))


def conflicting_order_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose versions disagree on anything but status."""
    return versions.conflicting_order_versions(clean(spark, tables_dir))


def freight_report_current_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The freight report counting each order once, at its latest status."""
    cur = current(spark, tables_dir, "categoria", "status_entrega", "valor_frete").where(F.col("status_entrega").isin(CANCELLED, DELIVERED))
    return cur.groupBy("status_entrega", "categoria").agg(
        F.count(F.lit(1)).alias("orders"), rounded_sum("valor_frete").alias("total_frete")
    )


def cancellation_rate_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of current orders cancelled rather than delivered, per order month."""
    cur = current(spark, tables_dir, "data_pedido", "status_entrega").where(
        F.col("status_entrega").isin(CANCELLED, DELIVERED) & F.col("data_pedido").isNotNull()
    )
    agg = cur.groupBy(analytics.order_month().alias("order_month")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("status_entrega") == CANCELLED).alias("cancelled")
    )
    return agg.select("order_month", "orders", "cancelled", (F.col("cancelled") / F.col("orders")).alias("cancel_rate"))


def late_exports(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Clean rows exported more than ``days`` after the order date."""
    times = tables.export_files(spark, tables_dir).select("export_file", "exported_at")
    rows = clean(spark, tables_dir).where(F.col("data_pedido").isNotNull()).join(times, "export_file")
    lag = F.datediff(utc_date(F.col("exported_at")), F.col("data_pedido"))
    return rows.select("export_file", "line_no", "id_pedido", "data_pedido", "exported_at", lag.alias("lag_days")).where(
        F.col("lag_days") > days
    )


def stuck_in_transit_orders(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Orders still in transit whose latest export is over ``days`` old,
    measured from the newest manifest time of a delivered file."""
    manifest = tables.export_files(spark, tables_dir)
    delivered_files = tables.export_lines(spark, tables_dir).select("export_file").distinct()
    t = manifest.join(delivered_files, "export_file", "left_semi").select(F.max("exported_at")).scalar()
    waited = F.unix_micros(F.lit(t)) - F.unix_micros(F.col("exported_at"))
    day_us = 86400 * 1_000_000
    cur = current(spark, tables_dir, "id_cliente", "data_pedido", "status_entrega").where(
        (F.col("status_entrega") == "em_transito") & F.col("exported_at").isNotNull()
    )
    return cur.where(waited > days * day_us).select(
        "id_pedido", "id_cliente", "data_pedido", "exported_at", F.floor(waited / day_us).cast("int").alias("days_waiting")
    )


def line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected export lines with their text and reason."""
    return ingest.quarantined_lines(tables.export_lines(spark, tables_dir))


LATEST_ORDER_STATE_SQL = with_views("SELECT * FROM latest_order_state", "latest_order_state")
ORDER_STATUS_HISTORY_SQL = with_views(
    """SELECT id_pedido, CAST(version AS INTEGER) AS version, export_file, line_no, exported_at, status_entrega,
           lag(status_entrega) OVER (PARTITION BY id_pedido ORDER BY version) AS previous_status
    FROM order_versions""",
    "order_versions",
)
ORDER_STATUS_TRANSITIONS_SQL = with_views(
    """SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT id_pedido) AS orders FROM (
      SELECT id_pedido, lag(status_entrega) OVER (PARTITION BY id_pedido ORDER BY version) AS from_status,
             status_entrega AS to_status, version
      FROM order_versions) WHERE version > 1 GROUP BY 1, 2""",
    "order_versions",
)
FREIGHT_REPORT_CURRENT_ORDERS_SQL = with_views(
    """SELECT status_entrega, categoria, count(*) AS orders, round(sum(valor_frete), 2) AS total_frete
    FROM latest_order_state WHERE status_entrega IN ('cancelado', 'entregue') GROUP BY 1, 2""",
    "latest_order_state",
)
CANCELLATION_RATE_BY_MONTH_SQL = with_views(
    """SELECT strftime(data_pedido, '%Y-%m') AS order_month, count(*) AS orders,
           count(*) FILTER (status_entrega = 'cancelado') AS cancelled,
           count(*) FILTER (status_entrega = 'cancelado') / count(*) AS cancel_rate
    FROM latest_order_state WHERE status_entrega IN ('cancelado', 'entregue') AND data_pedido IS NOT NULL
    GROUP BY 1""",
    "latest_order_state",
)
LATE_EXPORTS_SQL = with_views(
    """SELECT c.export_file, line_no, id_pedido, data_pedido, m.exported_at,
           CAST(CAST(m.exported_at AS DATE) - data_pedido AS INTEGER) AS lag_days
    FROM clean_orders c JOIN export_files m USING (export_file)
    WHERE data_pedido IS NOT NULL AND CAST(m.exported_at AS DATE) - data_pedido > 30""",
    "clean_orders",
)
CONFLICTING_ORDER_VERSIONS_SQL = with_views(
    """SELECT id_pedido, versions, list_sort(list_filter([
        CASE WHEN count(DISTINCT categoria) + max(CASE WHEN categoria IS NULL THEN 1 ELSE 0 END) > 1 THEN 'categoria' END,
        CASE WHEN count(DISTINCT cidade_entrega) + max(CASE WHEN cidade_entrega IS NULL THEN 1 ELSE 0 END) > 1 THEN 'cidade_entrega' END,
        CASE WHEN count(DISTINCT data_pedido) + max(CASE WHEN data_pedido IS NULL THEN 1 ELSE 0 END) > 1 THEN 'data_pedido' END,
        CASE WHEN count(DISTINCT id_cliente) + max(CASE WHEN id_cliente IS NULL THEN 1 ELSE 0 END) > 1 THEN 'id_cliente' END,
        CASE WHEN count(DISTINCT itens_pedido) + max(CASE WHEN itens_pedido IS NULL THEN 1 ELSE 0 END) > 1 THEN 'itens_pedido' END,
        CASE WHEN count(DISTINCT nome_cliente) + max(CASE WHEN nome_cliente IS NULL THEN 1 ELSE 0 END) > 1 THEN 'nome_cliente' END,
        CASE WHEN count(DISTINCT valor_frete) + max(CASE WHEN valor_frete IS NULL THEN 1 ELSE 0 END) > 1 THEN 'valor_frete' END
      ], lambda x: x IS NOT NULL)) AS differing_fields
    FROM (SELECT *, count(*) OVER (PARTITION BY id_pedido) AS versions FROM clean_orders)
    GROUP BY id_pedido, versions HAVING len(differing_fields) > 0""",
    "clean_orders",
)


def stratified_order_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible 1% sample of current orders in every status."""
    from orderlake.operators.sampling import stratified_sample

    cur = current(spark, tables_dir, "categoria", "status_entrega", "valor_frete")
    return stratified_sample(cur, "status_entrega", fraction, seed).select(
        "id_pedido", "status_entrega", "categoria", "valor_frete"
    )
