"""Jobs that explain freight totals and describe current orders for planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import categories, customers, freight_drivers
from orderlake.plans.common import clean, current
from orderlake.plans.customers import CUSTOMER_ROSTER_CURRENT_SQL
from orderlake.plans.sqlbase import WS, with_views
from orderlake.sources import tables


def freight_report_by_channel_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Freight per sales channel and month, with the change from the month before."""
    return freight_drivers.freight_by_channel_month(clean(spark, tables_dir), tables.export_files(spark, tables_dir))


def freight_overcount_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of the freight report comes from copies, old versions and double orders."""
    return freight_drivers.freight_overcount_causes(clean(spark, tables_dir), tables.export_files(spark, tables_dir))


def combined_shipment_savings(spark: SparkSession, tables_dir: str, days: int = 2) -> DataFrame:
    """Orders that could have travelled together, and the freight this would have saved."""
    rows = current(spark, tables_dir, "data_pedido", "id_cliente", "status_entrega", "cidade_entrega", "valor_frete")
    return freight_drivers.combined_shipment_savings(rows, days)


def customer_lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered merchandise and freight per customer, with segment and tenure."""
    rows = current(spark, tables_dir, "data_pedido", "id_cliente", "itens_pedido", "status_entrega", "valor_frete")
    return customers.customer_lifetime_value(rows, tables.customer_roster(spark, tables_dir))


def resolve_order_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One catalog category for each current order, from its label or else its items."""
    return categories.resolve_order_categories(current(spark, tables_dir, "categoria", "itens_pedido"), tables.product_catalog(spark, tables_dir))


FREIGHT_REPORT_BY_CHANNEL_MONTH_SQL = with_views(
    """WITH totals AS (
      SELECT coalesce(channel, 'unknown') AS channel, date_trunc('month', data_pedido) AS m, status_entrega, count(*) AS orders,
        round(coalesce(sum(valor_frete) FILTER (isfinite(valor_frete)), 0), 2) AS total_frete
      FROM clean_orders LEFT JOIN export_files USING (export_file)
      WHERE status_entrega IN ('cancelado', 'entregue') AND data_pedido IS NOT NULL GROUP BY ALL)
    SELECT t.channel, strftime(t.m, '%Y-%m') AS order_month, t.status_entrega, t.orders, t.total_frete,
      t.orders - coalesce(b.orders, 0) AS orders_change, round(t.total_frete - coalesce(b.total_frete, 0), 2) AS frete_change
    FROM totals t LEFT JOIN totals b
      ON b.channel = t.channel AND b.status_entrega = t.status_entrega AND b.m + INTERVAL 1 MONTH = t.m""",
    "clean_orders",
)

FREIGHT_OVERCOUNT_CAUSES_SQL = with_views(
    """WITH last AS (
      SELECT *, min(id_pedido) OVER (PARTITION BY data_pedido, id_cliente, nome_cliente, itens_pedido, categoria,
        status_entrega, cidade_entrega, valor_frete) < id_pedido AS again FROM latest_order_state),
    causes AS (
      SELECT v.status_entrega, v.categoria, v.valor_frete,
        CASE WHEN v.version = v.versions THEN CASE WHEN again THEN 'double' ELSE 'once' END
          WHEN (v.data_pedido, v.id_cliente, v.nome_cliente, v.itens_pedido, v.categoria, v.status_entrega, v.cidade_entrega, v.valor_frete)
            IS NOT DISTINCT FROM
            (l.data_pedido, l.id_cliente, l.nome_cliente, l.itens_pedido, l.categoria, l.status_entrega, l.cidade_entrega, l.valor_frete)
          THEN 'copy' ELSE 'outdated' END AS cause
      FROM order_versions v JOIN last l USING (id_pedido) WHERE v.status_entrega IN ('cancelado', 'entregue'))
    SELECT status_entrega, categoria, cause, count(*) AS rows, round(sum(valor_frete), 2) AS total_frete FROM causes GROUP BY ALL""",
    "latest_order_state",
)

COMBINED_SHIPMENT_SAVINGS_SQL = with_views(
    """WITH usable AS MATERIALIZED (
      SELECT id_cliente, cidade_entrega, data_pedido AS d, valor_frete AS f FROM latest_order_state
      WHERE status_entrega = 'entregue' AND id_cliente <> '' AND cidade_entrega <> '' AND data_pedido IS NOT NULL
        AND isfinite(valor_frete) AND valor_frete >= 0)
    SELECT * FROM (
      WITH RECURSIVE shipments AS (
        SELECT id_cliente, cidade_entrega, min(d) AS ship_start FROM usable GROUP BY ALL
        UNION ALL
        SELECT s.id_cliente, s.cidade_entrega, min(u.d) FROM shipments s JOIN usable u
          ON u.id_cliente = s.id_cliente AND u.cidade_entrega = s.cidade_entrega AND u.d > s.ship_start + 2
        GROUP BY s.id_cliente, s.cidade_entrega, s.ship_start)
      SELECT s.id_cliente, s.cidade_entrega, ship_start, count(*) AS orders, round(sum(f), 2) AS total_frete,
        round(sum(f) - max(f), 2) AS saved_frete
      FROM shipments s JOIN usable u
        ON u.id_cliente = s.id_cliente AND u.cidade_entrega = s.cidade_entrega AND u.d BETWEEN ship_start AND ship_start + 2
      GROUP BY ALL HAVING count(*) > 1)""",
    "latest_order_state",
)

# the valid items of an order, as lists of product, price and quantity
_ITEMS = f"""list_filter(list_transform(string_split(itens_pedido, ';'), lambda e: list_transform(string_split(e, ':'), lambda x: trim(x, {WS}))),
        lambda p: len(p) = 3 AND regexp_full_match(p[2], '[0-9]+([.][0-9]+)?') AND regexp_full_match(p[3], '[0-9]+')
          AND coalesce(TRY_CAST(p[3] AS INTEGER) >= 1, false))"""

CUSTOMER_LIFETIME_VALUE_SQL = with_views(
    f"""WITH roster AS ({CUSTOMER_ROSTER_CURRENT_SQL}),
    delivered AS (
      SELECT upper(id_cliente) AS customer_id, CASE WHEN isfinite(valor_frete) THEN valor_frete END AS f,
        list_sum(list_transform({_ITEMS}, lambda p: TRY_CAST(p[2] AS DOUBLE) * TRY_CAST(p[3] AS INTEGER))) AS m
      FROM latest_order_state WHERE status_entrega = 'entregue'),
    sums AS (SELECT customer_id, count(*) AS n, coalesce(sum(m), 0) AS m, coalesce(sum(f), 0) AS f FROM delivered GROUP BY 1)
    SELECT customer_id, coalesce(segment, 'unknown') AS segment,
      CAST((SELECT max(data_pedido) FROM latest_order_state) - signup_date AS INTEGER) AS tenure_days, coalesce(n, 0) AS orders,
      round(coalesce(m, 0), 2) AS merchandise, round(coalesce(f, 0), 2) AS frete, round(coalesce(m + f, 0), 2) AS lifetime_value
    FROM roster FULL JOIN sums USING (customer_id)""",
    "latest_order_state",
)


def _folded(text: str) -> str:
    return f"regexp_replace(trim(lower(strip_accents({text})), {WS}), '\\s+', ' ', 'g')"


RESOLVE_ORDER_CATEGORIES_SQL = with_views(
    f"""WITH names AS (SELECT {_folded('category')} AS folded, min(category) AS name FROM product_catalog GROUP BY 1),
    products AS (
      SELECT upper(product_id) AS product, arg_min(name, product_id) AS name
      FROM product_catalog JOIN names ON folded = {_folded('category')} GROUP BY 1),
    orders AS (SELECT id_pedido, categoria, {_ITEMS} AS items, {_folded('categoria')} AS folded FROM latest_order_state),
    votes AS (
      SELECT id_pedido, name, count(*) AS n FROM (SELECT id_pedido, unnest(items) AS p FROM orders)
      JOIN products ON product = upper(p[1]) GROUP BY ALL),
    voted AS (SELECT id_pedido, name FROM votes QUALIFY row_number() OVER (PARTITION BY id_pedido ORDER BY n DESC, name) = 1)
    SELECT id_pedido, categoria, coalesce(l.name, v.name) AS category,
      CASE WHEN l.name IS NOT NULL THEN 'label' WHEN v.name IS NOT NULL THEN 'items' ELSE 'none' END AS source
    FROM orders o LEFT JOIN names l ON l.folded = o.folded AND l.folded <> '' LEFT JOIN voted v USING (id_pedido)""",
    "latest_order_state",
)
