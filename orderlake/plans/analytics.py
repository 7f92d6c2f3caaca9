"""Reports over clean orders (every exported version counts)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import analytics as a
from orderlake.plans.common import clean
from orderlake.plans.sqlbase import with_views
from orderlake.sources import tables


def freight_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order count and total freight per delivery city and status."""
    return a.freight_by_city(clean(spark, tables_dir))


def freight_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily order count, total and mean freight per status."""
    return a.freight_daily(clean(spark, tables_dir))


def freight_monthly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered freight by category-month, month, year and overall."""
    return a.freight_monthly_rollup(clean(spark, tables_dir))


def freight_cube_status_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Freight for every status/category combination with all subtotals."""
    return a.freight_cube_status_category(clean(spark, tables_dir))


def freight_stats_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, min, max, mean and sample deviation of freight."""
    return a.freight_stats_by_category(clean(spark, tables_dir))


def freight_percentiles_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median and 90th percentile of delivered freight per category."""
    return a.freight_percentiles_by_category(clean(spark, tables_dir))


def freight_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Freight distribution in 5.00 buckets per status."""
    return a.freight_histogram(clean(spark, tables_dir))


def status_pivot_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order counts by status side by side per category."""
    return a.status_pivot_by_category(clean(spark, tables_dir))


def status_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every status value with its rows, orders and whether reports know it."""
    return a.status_value_counts(clean(spark, tables_dir))


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls, empties and distinct values of the nine order columns."""
    return a.column_profile(clean(spark, tables_dir))


def category_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category labels differing only in accents, case or spacing."""
    return a.category_spelling_variants(clean(spark, tables_dir))


def dedupe_exact_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct clean orders with their number of copies."""
    return a.dedupe_exact_lines(clean(spark, tables_dir))


def near_duplicate_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Same order content under different order ids."""
    return a.near_duplicate_orders(clean(spark, tables_dir))


def freight_zscore_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered orders more than three deviations from their category mean."""
    return a.freight_zscore_outliers(clean(spark, tables_dir))


def channel_freight_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The freight report split by the sales channel of each export file."""
    return a.channel_freight_report(clean(spark, tables_dir), tables.export_files(spark, tables_dir))


def freight_month_over_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly delivered freight per category against the same month a year before."""
    return a.freight_month_over_year(clean(spark, tables_dir))


def freight_moving_average_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day trailing average of daily delivered freight per category."""
    return a.freight_moving_average_7d(clean(spark, tables_dir))


def approx_distinct_customers_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct customers per category (HyperLogLog++)."""
    return a.approx_distinct_customers_by_category(clean(spark, tables_dir))


def approx_freight_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate freight quantiles per status."""
    return a.approx_freight_quantiles(clean(spark, tables_dir))


def approx_top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers holding at least 1% of clean rows."""
    return a.approx_top_customers(clean(spark, tables_dir))


FREIGHT_BY_CITY_SQL = with_views(
    """SELECT status_entrega, cidade_entrega, count(*) AS orders, round(sum(valor_frete), 2) AS total_frete
    FROM clean_orders GROUP BY 1, 2""",
    "clean_orders",
)
FREIGHT_DAILY_SQL = with_views(
    """SELECT data_pedido, status_entrega, count(*) AS orders, round(sum(valor_frete), 2) AS total_frete,
           avg(valor_frete) AS avg_frete
    FROM clean_orders WHERE data_pedido IS NOT NULL GROUP BY 1, 2""",
    "clean_orders",
)
FREIGHT_MONTHLY_ROLLUP_SQL = with_views(
    """SELECT CASE grouping(order_year, order_month, categoria) WHEN 0 THEN 'category' WHEN 1 THEN 'month'
                WHEN 3 THEN 'year' ELSE 'all' END AS level,
           order_year, order_month, categoria, count(*) AS orders, round(sum(valor_frete), 2) AS total_frete
    FROM (SELECT CAST(year(data_pedido) AS INTEGER) AS order_year, CAST(month(data_pedido) AS INTEGER) AS order_month,
                 categoria, valor_frete
          FROM clean_orders WHERE status_entrega = 'entregue' AND data_pedido IS NOT NULL)
    GROUP BY ROLLUP (order_year, order_month, categoria)""",
    "clean_orders",
)
FREIGHT_CUBE_STATUS_CATEGORY_SQL = with_views(
    """SELECT status_entrega, categoria, grouping(status_entrega) = 1 AS all_statuses,
           grouping(categoria) = 1 AS all_categories, count(*) AS orders, round(sum(valor_frete), 2) AS total_frete
    FROM clean_orders GROUP BY CUBE (status_entrega, categoria)""",
    "clean_orders",
)
FREIGHT_STATS_BY_CATEGORY_SQL = with_views(
    """SELECT status_entrega, categoria, count(*) AS orders, count(valor_frete) AS priced,
           min(valor_frete) AS min_frete, max(valor_frete) AS max_frete, avg(valor_frete) AS mean_frete,
           stddev_samp(valor_frete) AS stddev_frete
    FROM clean_orders GROUP BY 1, 2""",
    "clean_orders",
)
FREIGHT_PERCENTILES_BY_CATEGORY_SQL = with_views(
    """SELECT categoria, count(*) AS n, quantile_cont(valor_frete, 0.5) AS median_frete,
           quantile_cont(valor_frete, 0.9) AS p90_frete
    FROM clean_orders WHERE status_entrega = 'entregue' AND isfinite(valor_frete) GROUP BY 1""",
    "clean_orders",
)
FREIGHT_HISTOGRAM_SQL = with_views(
    """SELECT status_entrega, 5 * floor(valor_frete / 5) AS bucket_start, count(*) AS orders
    FROM clean_orders WHERE isfinite(valor_frete) GROUP BY 1, 2""",
    "clean_orders",
)
STATUS_PIVOT_BY_CATEGORY_SQL = with_views(
    """SELECT categoria, count(*) FILTER (status_entrega = 'entregue') AS entregue,
           count(*) FILTER (status_entrega = 'cancelado') AS cancelado,
           count(*) FILTER (status_entrega = 'em_transito') AS em_transito,
           count(*) FILTER (status_entrega NOT IN ('entregue', 'cancelado', 'em_transito')) AS other,
           count(*) AS total
    FROM clean_orders GROUP BY 1""",
    "clean_orders",
)
STATUS_VALUE_COUNTS_SQL = with_views(
    """SELECT status_entrega, count(*) AS rows, count(DISTINCT id_pedido) AS orders,
           status_entrega IN ('entregue', 'cancelado', 'em_transito') AS known
    FROM clean_orders GROUP BY 1""",
    "clean_orders",
)
DEDUPE_EXACT_LINES_SQL = with_views(
    """SELECT id_pedido, data_pedido, id_cliente, nome_cliente, itens_pedido, categoria, status_entrega,
           cidade_entrega, valor_frete, count(*) AS copies
    FROM clean_orders GROUP BY ALL""",
    "clean_orders",
)
NEAR_DUPLICATE_ORDERS_SQL = with_views(
    """SELECT id_cliente, data_pedido, itens_pedido, categoria, valor_frete,
           list_sort(list_distinct(list(id_pedido))) AS order_ids, count(*) AS rows
    FROM clean_orders WHERE data_pedido IS NOT NULL
    GROUP BY ALL HAVING count(DISTINCT id_pedido) >= 2""",
    "clean_orders",
)
FREIGHT_ZSCORE_OUTLIERS_SQL = with_views(
    """SELECT export_file, line_no, categoria, valor_frete, z FROM (
      SELECT *, (valor_frete - avg(valor_frete) OVER w) / stddev_pop(valor_frete) OVER w AS z,
             stddev_pop(valor_frete) OVER w AS sd
      FROM clean_orders WHERE status_entrega = 'entregue' AND isfinite(valor_frete)
      WINDOW w AS (PARTITION BY categoria))
    WHERE sd > 0 AND abs(z) > 3""",
    "clean_orders",
)
CHANNEL_FREIGHT_REPORT_SQL = with_views(
    """SELECT coalesce(m.channel, 'unknown') AS channel, status_entrega, categoria, count(*) AS orders,
           round(sum(valor_frete), 2) AS total_frete
    FROM clean_orders c LEFT JOIN export_files m USING (export_file)
    WHERE status_entrega IN ('cancelado', 'entregue') GROUP BY 1, 2, 3""",
    "clean_orders",
)
FREIGHT_MONTH_OVER_YEAR_SQL = with_views(
    """WITH m AS (
      SELECT categoria, date_trunc('month', data_pedido) AS mo, round(sum(valor_frete), 2) AS total_frete
      FROM clean_orders WHERE status_entrega = 'entregue' AND data_pedido IS NOT NULL AND isfinite(valor_frete)
      GROUP BY 1, 2)
    SELECT a.categoria, strftime(a.mo, '%Y-%m') AS order_month, a.total_frete, b.total_frete AS prev_year_frete,
           CASE WHEN b.total_frete <> 0 THEN a.total_frete / b.total_frete - 1 END AS growth
    FROM m a LEFT JOIN m b ON a.categoria = b.categoria AND b.mo = a.mo - INTERVAL 12 MONTH""",
    "clean_orders",
)
FREIGHT_MOVING_AVERAGE_7D_SQL = with_views(
    """WITH d AS (
      SELECT categoria, data_pedido AS order_date, sum(valor_frete) AS daily_frete
      FROM clean_orders WHERE status_entrega = 'entregue' AND data_pedido IS NOT NULL AND isfinite(valor_frete)
      GROUP BY 1, 2)
    SELECT categoria, order_date, daily_frete,
           sum(daily_frete) OVER (PARTITION BY categoria ORDER BY order_date
                                  RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) / 7 AS avg_7d
    FROM d""",
    "clean_orders",
)
COLUMN_PROFILE_SQL = with_views(
    """SELECT column_name, count(*) AS rows, count(*) FILTER (v IS NULL) AS nulls,
           count(*) FILTER (v = '') AS empties, count(DISTINCT v) AS distinct_values
    FROM (SELECT 'id_pedido' AS column_name, CAST(id_pedido AS VARCHAR) AS v FROM clean_orders
      UNION ALL SELECT 'data_pedido' AS column_name, CAST(data_pedido AS VARCHAR) AS v FROM clean_orders
      UNION ALL SELECT 'id_cliente' AS column_name, CAST(id_cliente AS VARCHAR) AS v FROM clean_orders
      UNION ALL SELECT 'nome_cliente' AS column_name, CAST(nome_cliente AS VARCHAR) AS v FROM clean_orders
      UNION ALL SELECT 'itens_pedido' AS column_name, CAST(itens_pedido AS VARCHAR) AS v FROM clean_orders
      UNION ALL SELECT 'categoria' AS column_name, CAST(categoria AS VARCHAR) AS v FROM clean_orders
      UNION ALL SELECT 'status_entrega' AS column_name, CAST(status_entrega AS VARCHAR) AS v FROM clean_orders
      UNION ALL SELECT 'cidade_entrega' AS column_name, CAST(cidade_entrega AS VARCHAR) AS v FROM clean_orders
      UNION ALL SELECT 'valor_frete' AS column_name, CAST(valor_frete AS VARCHAR) AS v FROM clean_orders)
    GROUP BY 1""",
    "clean_orders",
)
