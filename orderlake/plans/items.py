"""Item-level jobs: unpacked items, catalog matching and baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import items as i
from orderlake.operators.reports import DELIVERED
from orderlake.plans.common import clean, current
from orderlake.plans.sqlbase import WS, with_views
from orderlake.sources import tables


def explode_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per item of every clean order row."""
    return i.explode_order_items(clean(spark, tables_dir))


def items_with_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid items matched to the catalog, with the charged/list price ratio."""
    return i.items_with_catalog_report(i.explode_order_items(clean(spark, tables_dir)), tables.product_catalog(spark, tables_dir))


def price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items charged outside the 5% band around the list price."""
    return i.price_outliers(items_with_catalog(spark, tables_dir))


def unknown_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product ids of valid items that the catalog does not know."""
    items = i.explode_order_items(clean(spark, tables_dir), keep=("id_pedido",))
    return i.unknown_products(items, tables.product_catalog(spark, tables_dir))


def revenue_by_category_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchandise revenue and units per category and status."""
    return i.revenue_by_category_status(clean(spark, tables_dir))


def order_value_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per clean order: items, units, merchandise value and freight share."""
    return i.order_value_summary(clean(spark, tables_dir))


def top_products_by_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten best-selling products per catalog category by delivered quantity."""
    items = i.explode_order_items(clean(spark, tables_dir).where(F.col("status_entrega") == DELIVERED))
    matched = i.items_with_catalog(items, tables.product_catalog(spark, tables_dir))
    return i.top_products_by_quantity(matched)


def item_category_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders labelled with one category holding products of another."""
    items = i.explode_order_items(clean(spark, tables_dir), keep=("id_pedido", "categoria"))
    return i.item_category_mismatch(i.items_with_catalog(items, tables.product_catalog(spark, tables_dir)))


def freight_per_kg_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered freight per kilogram shipped, per category."""
    return i.freight_per_kg_by_category(current(spark, tables_dir, "itens_pedido", "categoria", "status_entrega", "valor_frete"), tables.product_catalog(spark, tables_dir))


def frequent_product_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product pairs bought together in many current orders."""
    return i.frequent_product_pairs(i.order_product_sets(current(spark, tables_dir, "itens_pedido")))


def product_association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase rules with support, confidence and lift from frequent pairs."""
    return i.product_association_rules(i.order_product_sets(current(spark, tables_dir, "itens_pedido")))


ITEMS_SQL = """
SELECT export_file, line_no, id_pedido, status_entrega, categoria, item_no, product_id, unit_price, quantity,
       len(parts) = 3 AND unit_price IS NOT NULL AND quantity IS NOT NULL AS valid
FROM (
  SELECT *, parts[1] AS product_id,
         CASE WHEN regexp_full_match(parts[2], '[0-9]+(\\.[0-9]+)?') THEN CAST(parts[2] AS DOUBLE) END AS unit_price,
         CASE WHEN regexp_full_match(parts[3], '[0-9]+') AND TRY_CAST(parts[3] AS HUGEINT) BETWEEN 1 AND 2147483647
              THEN CAST(parts[3] AS INTEGER) END AS quantity
  FROM (
    SELECT *, list_transform(string_split(entry, ':'), lambda p: trim(p, {WS})) AS parts
    FROM (
      SELECT export_file, line_no, id_pedido, status_entrega, categoria,
             CAST(generate_subscripts(string_split(itens_pedido, ';'), 1) AS INTEGER) AS item_no,
             unnest(string_split(itens_pedido, ';')) AS entry
      FROM clean_orders)
    WHERE trim(entry, {WS}) <> ''))
"""


def _compose_items(body: str) -> str:
    """``body`` over the clean orders and their items (view ``items``)."""
    return with_views(f"WITH items AS ({ITEMS_SQL.replace('{WS}', WS)})\n{body}", "clean_orders")


EXPLODE_ORDER_ITEMS_SQL = _compose_items(
    "SELECT export_file, line_no, item_no, product_id, unit_price, quantity, valid FROM items"
)
ITEMS_WITH_CATALOG_SQL = _compose_items(
    """SELECT export_file, line_no, item_no, c.product_id, product_name, category, list_price, unit_price, quantity,
           unit_price / list_price AS price_ratio
    FROM items i JOIN product_catalog c ON upper(i.product_id) = upper(c.product_id) WHERE valid"""
)
UNKNOWN_PRODUCTS_SQL = _compose_items(
    """SELECT product_id, count(*) AS items, count(DISTINCT id_pedido) AS orders FROM items i
    WHERE valid AND upper(product_id) NOT IN (SELECT upper(product_id) FROM product_catalog) GROUP BY 1"""
)
REVENUE_BY_CATEGORY_STATUS_SQL = _compose_items(
    """SELECT c.status_entrega, c.categoria, count(*) AS orders, coalesce(sum(u), 0) AS units,
           round(coalesce(sum(r), 0), 2) AS revenue
    FROM clean_orders c LEFT JOIN (
      SELECT export_file, line_no, sum(quantity) AS u, sum(unit_price * quantity) AS r FROM items WHERE valid
      GROUP BY 1, 2) x USING (export_file, line_no)
    GROUP BY 1, 2"""
)
ORDER_VALUE_SUMMARY_SQL = _compose_items(
    """SELECT export_file, line_no, c.id_pedido, CAST(coalesce(n, 0) AS INTEGER) AS items,
           CAST(coalesce(bad, 0) AS INTEGER) AS invalid_items, coalesce(u, 0) AS units,
           round(coalesce(r, 0), 2) AS merchandise,
           CASE WHEN valor_frete IS NOT NULL AND round(coalesce(r, 0), 2) + valor_frete <> 0
                THEN valor_frete / (round(coalesce(r, 0), 2) + valor_frete) END AS freight_share
    FROM clean_orders c LEFT JOIN (
      SELECT export_file, line_no, count(*) AS n, count(*) FILTER (NOT valid) AS bad,
             sum(quantity) FILTER (valid) AS u, sum(unit_price * quantity) FILTER (valid) AS r
      FROM items GROUP BY 1, 2) x USING (export_file, line_no)"""
)
PRICE_OUTLIERS_SQL = _compose_items(
    """SELECT export_file, line_no, item_no, c.product_id, unit_price, list_price, unit_price / list_price AS price_ratio
    FROM items i JOIN product_catalog c ON upper(i.product_id) = upper(c.product_id)
    WHERE valid AND (unit_price < list_price * 0.95 - 0.005 OR unit_price > list_price * 1.05 + 0.005)"""
)
TOP_PRODUCTS_BY_QUANTITY_SQL = _compose_items(
    """SELECT category, product_id, product_name, quantity, CAST(rank AS INTEGER) AS rank FROM (
      SELECT *, rank() OVER (PARTITION BY category ORDER BY quantity DESC) AS rank FROM (
        SELECT c.category, c.product_id, c.product_name, sum(i.quantity) AS quantity
        FROM items i JOIN product_catalog c ON upper(i.product_id) = upper(c.product_id)
        WHERE valid AND status_entrega = 'entregue' GROUP BY 1, 2, 3))
    WHERE rank <= 10"""
)
ITEM_CATEGORY_MISMATCH_SQL = _compose_items(
    """SELECT export_file, line_no, id_pedido, categoria, list_sort(list_distinct(list(c.category))) AS item_categories
    FROM items i JOIN product_catalog c ON upper(i.product_id) = upper(c.product_id)
    WHERE valid GROUP BY 1, 2, 3, 4
    HAVING bool_or(categoria = '' OR lower(trim(strip_accents(c.category))) <> lower(trim(strip_accents(categoria))))"""
)
