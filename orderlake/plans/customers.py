"""Customer jobs: roster versions, per-customer metrics and roster checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import customers as c
from orderlake.plans.common import current
from orderlake.plans.sqlbase import WS, with_views
from orderlake.sources import tables


def customer_roster_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current record of each customer."""
    return c.customer_roster_current(tables.customer_roster(spark, tables_dir))


def customer_roster_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer versions as validity intervals."""
    return c.customer_roster_history(tables.customer_roster(spark, tables_dir))


def customer_city_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home-city changes between roster versions."""
    return c.customer_city_moves(tables.customer_roster(spark, tables_dir))


def customer_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: orders by outcome, delivered freight, first and last dates."""
    return c.customer_order_summary(current(spark, tables_dir, "data_pedido", "id_cliente", "status_entrega", "valor_frete"))


def inactive_customers(spark: SparkSession, tables_dir: str, days: int = 180) -> DataFrame:
    """Customers without an order for more than ``days`` before the data ends."""
    return c.inactive_customers(c.customer_order_summary(current(spark, tables_dir, "data_pedido", "id_cliente", "status_entrega", "valor_frete")), days)


def top_customers_by_freight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten customers with the most delivered freight, ties kept."""
    return c.top_customers_by_freight(customer_order_summary(spark, tables_dir))


def customer_rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and monetary quintile scores per customer."""
    return c.customer_rfm_scores(current(spark, tables_dir, "data_pedido", "id_cliente", "status_entrega", "valor_frete"))


def customer_order_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days between each order and the customer's previous one."""
    return c.customer_order_gaps(current(spark, tables_dir, "data_pedido", "id_cliente"))


def customer_running_freight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running delivered freight per customer over time."""
    return c.customer_running_freight(current(spark, tables_dir, "data_pedido", "id_cliente", "status_entrega", "valor_frete"))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly retention by first-order month."""
    return c.cohort_retention(current(spark, tables_dir, "data_pedido", "id_cliente"))


def orders_unknown_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current orders naming a customer missing from the roster."""
    return c.orders_unknown_customer(current(spark, tables_dir, "data_pedido", "id_cliente", "status_entrega"), tables.customer_roster(spark, tables_dir))


def customer_name_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current orders whose customer name disagrees with the roster."""
    return c.customer_name_mismatch(current(spark, tables_dir, "id_cliente", "nome_cliente"), customer_roster_current(spark, tables_dir))


def segment_freight_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered and cancelled freight per roster segment."""
    return c.segment_freight_report(current(spark, tables_dir, "id_cliente", "status_entrega", "valor_frete"), customer_roster_current(spark, tables_dir))


def top_cities_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three delivery cities with the most delivered freight per category."""
    return c.top_cities_per_category(current(spark, tables_dir, "categoria", "cidade_entrega", "status_entrega", "valor_frete"))


_ROSTER_CURRENT = """
SELECT customer_id, customer_name, home_city, state, segment, signup_date, updated_at, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, customer_name DESC,
                               home_city DESC NULLS LAST, state DESC NULLS LAST, segment DESC, signup_date DESC) AS rn,
         count(*) OVER (PARTITION BY customer_id) AS versions
  FROM (SELECT DISTINCT customer_id, customer_name, home_city, state, segment, signup_date, updated_at
        FROM customer_roster))
WHERE rn = 1
"""
CUSTOMER_ROSTER_CURRENT_SQL = _ROSTER_CURRENT
CUSTOMER_ROSTER_HISTORY_SQL = """
SELECT customer_id, CAST(version AS INTEGER) AS version, customer_name, home_city, state, segment,
       updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY customer_id ORDER BY version) AS valid_to,
       version = count(*) OVER (PARTITION BY customer_id) AS is_current
FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at, customer_name, home_city NULLS FIRST,
                               state NULLS FIRST, segment, signup_date) AS version
  FROM (SELECT DISTINCT customer_id, customer_name, home_city, state, segment, signup_date, updated_at
        FROM customer_roster))
"""
CUSTOMER_ORDER_SUMMARY_SQL = with_views(
    """SELECT id_cliente, count(*) AS orders, count(*) FILTER (status_entrega = 'entregue') AS delivered,
           count(*) FILTER (status_entrega = 'cancelado') AS cancelled,
           round(sum(valor_frete) FILTER (status_entrega = 'entregue'), 2) AS delivered_frete,
           min(data_pedido) AS first_order_date, max(data_pedido) AS last_order_date
    FROM latest_order_state GROUP BY 1""",
    "latest_order_state",
)
CUSTOMER_ORDER_GAPS_SQL = with_views(
    """SELECT id_pedido, id_cliente, data_pedido, prev_order_date,
           CAST(data_pedido - prev_order_date AS INTEGER) AS gap_days FROM (
      SELECT id_pedido, id_cliente, data_pedido,
             lag(data_pedido) OVER (PARTITION BY id_cliente ORDER BY data_pedido, id_pedido) AS prev_order_date
      FROM latest_order_state WHERE data_pedido IS NOT NULL)""",
    "latest_order_state",
)
CUSTOMER_RUNNING_FREIGHT_SQL = with_views(
    """SELECT id_cliente, id_pedido, data_pedido, valor_frete,
           sum(valor_frete) OVER (PARTITION BY id_cliente ORDER BY data_pedido, id_pedido
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_frete
    FROM latest_order_state
    WHERE status_entrega = 'entregue' AND data_pedido IS NOT NULL AND isfinite(valor_frete)""",
    "latest_order_state",
)
ORDERS_UNKNOWN_CUSTOMER_SQL = with_views(
    """SELECT id_pedido, id_cliente, data_pedido, status_entrega FROM latest_order_state
    WHERE id_cliente = '' OR upper(id_cliente) NOT IN (SELECT customer_id FROM customer_roster)""",
    "latest_order_state",
)
COHORT_RETENTION_SQL = with_views(
    """WITH m AS (SELECT DISTINCT id_cliente, date_trunc('month', data_pedido) AS mo
                  FROM latest_order_state WHERE data_pedido IS NOT NULL),
         f AS (SELECT id_cliente, min(mo) AS cohort FROM m GROUP BY 1),
         p AS (SELECT cohort, CAST(date_diff('month', cohort, mo) AS INTEGER) AS months_since, count(*) AS customers
               FROM m JOIN f USING (id_cliente) GROUP BY 1, 2)
    SELECT strftime(p.cohort, '%Y-%m') AS cohort_month, p.months_since, p.customers,
           p.customers / s.customers AS retention
    FROM p JOIN p s ON s.cohort = p.cohort AND s.months_since = 0""",
    "latest_order_state",
)


def customer_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids that are probably the same person or company."""
    from orderlake.operators.graph import customer_identity_clusters as clusters

    return clusters(customer_roster_current(spark, tables_dir))
TOP_CITIES_PER_CATEGORY_SQL = with_views(
    """SELECT categoria, cidade_entrega, total_frete, CAST(rank AS INTEGER) AS rank FROM (
      SELECT *, rank() OVER (PARTITION BY categoria ORDER BY total_frete DESC) AS rank FROM (
        SELECT categoria, cidade_entrega, round(sum(valor_frete), 2) AS total_frete FROM latest_order_state
        WHERE status_entrega = 'entregue' AND cidade_entrega <> '' AND isfinite(valor_frete) GROUP BY 1, 2))
    WHERE rank <= 3""",
    "latest_order_state",
)
INACTIVE_CUSTOMERS_SQL = with_views(
    """SELECT id_cliente, max(data_pedido) AS last_order_date,
           CAST((SELECT max(data_pedido) FROM latest_order_state) - max(data_pedido) AS INTEGER) AS days_inactive,
           count(*) AS orders
    FROM latest_order_state GROUP BY 1
    HAVING max(data_pedido) IS NOT NULL AND (SELECT max(data_pedido) FROM latest_order_state) - max(data_pedido) > 180""",
    "latest_order_state",
)
TOP_CUSTOMERS_BY_FREIGHT_SQL = with_views(
    """SELECT id_cliente, delivered_frete, CAST(rank AS INTEGER) AS rank FROM (
      SELECT *, rank() OVER (ORDER BY delivered_frete DESC) AS rank FROM (
        SELECT id_cliente, round(sum(valor_frete) FILTER (status_entrega = 'entregue'), 2) AS delivered_frete
        FROM latest_order_state GROUP BY 1) WHERE isfinite(delivered_frete))
    WHERE rank <= 10""",
    "latest_order_state",
)
CUSTOMER_RFM_SCORES_SQL = with_views(
    """WITH p AS (
      SELECT id_cliente, CAST((SELECT max(data_pedido) FROM latest_order_state) - max(data_pedido) AS INTEGER) AS recency_days,
             count(*) AS frequency, round(coalesce(sum(valor_frete) FILTER (isfinite(valor_frete)), 0), 2) AS monetary
      FROM latest_order_state WHERE status_entrega = 'entregue' AND data_pedido IS NOT NULL GROUP BY 1),
    m AS (SELECT count(*) AS m FROM p)
    SELECT id_cliente, recency_days, frequency, monetary,
      CAST(1 + floor(5 * (SELECT count(*) FROM p q WHERE q.recency_days > p.recency_days) / m) AS INTEGER) AS r_score,
      CAST(1 + floor(5 * (SELECT count(*) FROM p q WHERE q.frequency < p.frequency) / m) AS INTEGER) AS f_score,
      CAST(1 + floor(5 * (SELECT count(*) FROM p q WHERE q.monetary < p.monetary) / m) AS INTEGER) AS m_score
    FROM p, m""",
    "latest_order_state",
)
SEGMENT_FREIGHT_REPORT_SQL = with_views(
    f"""SELECT coalesce(r.segment, 'unknown') AS segment, status_entrega, count(*) AS orders,
           count(DISTINCT id_cliente) AS customers, round(sum(valor_frete), 2) AS total_frete
    FROM latest_order_state o LEFT JOIN ({_ROSTER_CURRENT}) r ON upper(o.id_cliente) = r.customer_id
    WHERE status_entrega IN ('entregue', 'cancelado') GROUP BY 1, 2""",
    "latest_order_state",
)
CUSTOMER_NAME_MISMATCH_SQL = with_views(
    f"""SELECT id_pedido, id_cliente, a AS order_name, b AS roster_name FROM (
      SELECT o.id_pedido, o.id_cliente,
             lower(regexp_replace(trim(o.nome_cliente, {WS}), '[' || {WS} || ']+', ' ', 'g')) AS a,
             lower(regexp_replace(trim(r.customer_name, {WS}), '[' || {WS} || ']+', ' ', 'g')) AS b
      FROM latest_order_state o JOIN ({_ROSTER_CURRENT}) r ON upper(o.id_cliente) = r.customer_id)
    WHERE a <> b""",
    "latest_order_state",
)
CUSTOMER_CITY_MOVES_SQL = f"""
SELECT customer_id, version, from_city, to_city, valid_from AS moved_at FROM (
  SELECT customer_id, version, lag(home_city) OVER (PARTITION BY customer_id ORDER BY version) AS from_city,
         home_city AS to_city, valid_from
  FROM ({CUSTOMER_ROSTER_HISTORY_SQL}))
WHERE version > 1 AND from_city IS DISTINCT FROM to_city
"""
