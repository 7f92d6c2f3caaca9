"""Jobs that publish sales data for others: facts, restatements, recommendations,
repaired lines and pseudonymised orders."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import facts, pseudonyms, recommendations, recovery, restatement
from orderlake.plans.common import clean, current
from orderlake.plans.sqlbase import WS, with_views
from orderlake.session import stable_table_dir
from orderlake.sources import tables
from orderlake.sources.snapshots import publish_snapshot, read_snapshot


def freight_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Freight totals as known when each month closed, beside today's."""
    return restatement.freight_restatement(clean(spark, tables_dir), tables.export_files(spark, tables_dir))


def order_item_facts(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Publish the sales fact table and return it as read back. Each run replaces the
    table; without ``table_path`` it lies below the session's shared folder, at a path
    fixed by the input folder (see :mod:`orderlake.sources.snapshots`)."""
    path = table_path or stable_table_dir(spark, "order_item_facts", tables_dir)
    orders = current(spark, tables_dir, "data_pedido", "id_cliente", "itens_pedido", "status_entrega", "valor_frete")
    rows = facts.order_item_facts(orders, tables.customer_roster(spark, tables_dir), tables.product_catalog(spark, tables_dir))
    publish_snapshot(spark, path, facts=rows)
    return read_snapshot(spark, path, "facts")


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to five products for each customer that it has not ordered yet."""
    return recommendations.product_recommendations(
        current(spark, tables_dir, "id_cliente", "itens_pedido"), tables.product_catalog(spark, tables_dir)
    )


def recover_rejected_orders(
    spark: SparkSession, tables_dir: str, replay_path: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """Repair rejected lines for replay and keep the others in quarantine. Without paths
    both tables lie below the session's shared folder."""
    base = stable_table_dir(spark, "recovered_orders", tables_dir)
    return recovery.recover_rejected_orders(
        tables.export_lines(spark, tables_dir), replay_path or f"{base}/replay", quarantine_path or f"{base}/quarantine"
    )


def pseudonymised_orders(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Clean orders with tokens for customers. Give the same ``secret`` to keep tokens
    from run to run; without one, each run makes its own and forgets it."""
    return pseudonyms.pseudonymised_orders(clean(spark, tables_dir), secret or secrets.token_hex(32))


FREIGHT_RESTATEMENT_SQL = with_views(
    """WITH months AS (
      SELECT DISTINCT date_trunc('month', data_pedido) AS m FROM clean_orders WHERE data_pedido IS NOT NULL),
    at_close AS (
      SELECT m, arg_max(v, version) AS s FROM months JOIN order_versions v
        ON v.exported_at IS NULL OR v.exported_at < m + INTERVAL 1 MONTH
      GROUP BY m, id_pedido),
    closed AS (SELECT m, s.status_entrega AS st, s.categoria AS c, s.valor_frete AS f FROM at_close
      WHERE date_trunc('month', s.data_pedido) = m AND s.status_entrega IN ('cancelado', 'entregue')),
    today AS (SELECT date_trunc('month', data_pedido) AS m, status_entrega AS st, categoria AS c, valor_frete AS f
      FROM latest_order_state WHERE data_pedido IS NOT NULL AND status_entrega IN ('cancelado', 'entregue')),
    both_times AS (SELECT *, 1 AS closed FROM closed UNION ALL SELECT *, 0 FROM today),
    totals AS (
      SELECT strftime(m, '%Y-%m') AS order_month, st AS status_entrega, c AS categoria,
        count(*) FILTER (closed = 1) AS closed_orders,
        round(coalesce(sum(f) FILTER (closed = 1 AND isfinite(f)), 0), 2) AS closed_frete,
        count(*) FILTER (closed = 0) AS current_orders,
        round(coalesce(sum(f) FILTER (closed = 0 AND isfinite(f)), 0), 2) AS current_frete
      FROM both_times GROUP BY ALL)
    SELECT *, round(current_frete - closed_frete, 2) AS restated_frete FROM totals""",
    "latest_order_state",
)

ORDER_ITEM_FACTS_SQL = with_views(
    f"""WITH history AS (
      SELECT customer_id, segment, home_city, updated_at AS valid_from,
        lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at, customer_name, home_city NULLS FIRST,
          state NULLS FIRST, segment, signup_date) AS valid_to
      FROM (SELECT DISTINCT * FROM customer_roster)),
    entries AS (
      SELECT l.*, i AS item_no, list_transform(string_split(string_split(itens_pedido, ';')[i], ':'), lambda x: trim(x, {WS})) AS p
      FROM latest_order_state l, unnest(range(1, len(string_split(itens_pedido, ';')) + 1)) r(i)),
    priced AS (
      SELECT *, upper(p[1]) AS product, TRY_CAST(p[2] AS DOUBLE) AS price, TRY_CAST(p[3] AS INTEGER) AS quantity FROM entries
      WHERE len(p) = 3 AND regexp_full_match(p[2], '[0-9]+([.][0-9]+)?') AND regexp_full_match(p[3], '[0-9]+')
        AND TRY_CAST(p[3] AS INTEGER) >= 1),
    shared AS (
      SELECT *, price * quantity AS merchandise, sum(price * quantity) OVER (PARTITION BY id_pedido) AS total,
        count(*) OVER (PARTITION BY id_pedido) AS n FROM priced)
    SELECT id_pedido, CAST(item_no AS INTEGER) AS item_no, data_pedido, status_entrega, id_cliente, h.segment, h.home_city,
      product AS product_id,
      (SELECT arg_min(category, product_id) FROM product_catalog c WHERE upper(c.product_id) = product) AS category,
      quantity, merchandise,
      valor_frete * CASE WHEN total = 0 THEN 1.0 / n ELSE merchandise / total END AS frete_share
    FROM shared s LEFT JOIN history h ON h.customer_id = upper(id_cliente)
      AND h.valid_from <= data_pedido AND (h.valid_to IS NULL OR h.valid_to > data_pedido)""",
    "latest_order_state",
)

PRODUCT_RECOMMENDATIONS_SQL = with_views(
    f"""WITH items AS (
      SELECT id_cliente, list_transform(string_split(unnest(string_split(itens_pedido, ';')), ':'), lambda x: trim(x, {WS})) AS p
      FROM latest_order_state WHERE id_cliente <> ''),
    basket AS (
      SELECT DISTINCT id_cliente, product_id AS p FROM items JOIN product_catalog ON upper(product_id) = upper(p[1])
      WHERE len(p) = 3 AND regexp_full_match(p[2], '[0-9]+([.][0-9]+)?') AND regexp_full_match(p[3], '[0-9]+')
        AND TRY_CAST(p[3] AS INTEGER) >= 1),
    buyers AS (SELECT p, count(*) AS n FROM basket GROUP BY p),
    pairs AS (
      SELECT a.p, b.p AS q, count(*) / sqrt(any_value(x.n) * any_value(y.n)) AS similarity
      FROM basket a JOIN basket b ON a.id_cliente = b.id_cliente AND a.p <> b.p
      JOIN buyers x ON x.p = a.p JOIN buyers y ON y.p = b.p GROUP BY ALL),
    scores AS (
      SELECT id_cliente, q, round(sum(similarity), 9) AS score FROM basket JOIN pairs USING (p) GROUP BY ALL),
    ranked AS (
      SELECT s.id_cliente, row_number() OVER (PARTITION BY s.id_cliente ORDER BY score DESC, q) AS rank, q AS product_id, score
      FROM scores s ANTI JOIN basket b ON b.id_cliente = s.id_cliente AND b.p = s.q WHERE score > 0)
    SELECT id_cliente, CAST(rank AS INTEGER) AS rank, product_id, score FROM ranked WHERE rank <= 5""",
    "latest_order_state",
)
