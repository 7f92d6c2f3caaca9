"""Each cleaning and reporting step as a job over the export lines.

Every job runs the steps before it, so its result is what that step sees
and returns in the full pipeline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import reports, steps
from orderlake.plans.common import clean
from orderlake.plans.sqlbase import WS, with_views
from orderlake.sources import sinks
from orderlake.sources.tables import export_lines


def drop_blank_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines that are not blank."""
    return steps.drop_blank_lines(export_lines(spark, tables_dir))


def drop_short_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-blank lines with at least nine fields."""
    return steps.drop_short_rows(drop_blank_lines(spark, tables_dir))


def parse_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Those lines split into nine stripped fields named as in the file header."""
    return steps.parse_order_lines(drop_short_rows(spark, tables_dir))


def drop_header_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed rows that are not header lines."""
    return steps.drop_header_rows(parse_order_lines(spark, tables_dir))


def normalize_column_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed data rows with lower-case column names."""
    return steps.normalize_column_names(drop_header_rows(spark, tables_dir))


def normalize_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed data rows, every field stripped and lower-cased."""
    return steps.normalize_strings(normalize_column_names(spark, tables_dir))


def parse_order_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised rows with the converted order date beside its text."""
    return steps.parse_order_date(normalize_strings(spark, tables_dir))


def parse_freight_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised rows with the converted date and freight beside their text."""
    return steps.parse_freight_amount(parse_order_date(spark, tables_dir))


def drop_invalid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose date and freight converted, typed: the clean orders."""
    return steps.drop_invalid_rows(parse_freight_amount(spark, tables_dir))


def filter_cancelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean orders with status exactly 'cancelado'."""
    return reports.filter_status(clean(spark, tables_dir), reports.CANCELLED)


def filter_delivered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean orders with status exactly 'entregue'."""
    return reports.filter_status(clean(spark, tables_dir), reports.DELIVERED)


def project_category_freight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category and freight of the cancelled and delivered orders."""
    orders = clean(spark, tables_dir)
    return reports.project_category_freight(orders.where(orders.status_entrega.isin(*reports.COUNTED_STATUSES)))


def sum_cancelled_freight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Freight per category over cancelled orders."""
    return reports.sum_freight_by_category(reports.project_category_freight(filter_cancelled(spark, tables_dir)))


def sum_delivered_freight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Freight per category over delivered orders."""
    return reports.sum_freight_by_category(reports.project_category_freight(filter_delivered(spark, tables_dir)))


def union_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both per-status totals concatenated: the report in its two-branch form."""
    return reports.union_totals(sum_cancelled_freight(spark, tables_dir), sum_delivered_freight(spark, tables_dir))


def format_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The freight report rendered as ``categoria,total_frete`` CSV lines."""
    return sinks.format_report_lines(reports.freight_report(clean(spark, tables_dir)))


def _field(i: int) -> str:
    return f"trim(coalesce(f[{i}], ''), {WS})"


_SPLIT = """
  SELECT export_file, line_no, coalesce(line, '') AS line,
    CASE WHEN strpos(coalesce(line, ''), '"') > 0 THEN
      list_transform(
        regexp_extract_all(',' || line, ',("(?:[^"]|"")*(?:"[^,]*)?|[^,]*)', 1),
        lambda x: CASE WHEN starts_with(x, '"')
                  THEN replace(regexp_extract(x, '^"((?:[^"]|"")*)', 1), '""', '"')
                       || regexp_extract(x, '(?s)^"(?:[^"]|"")*"(.*)$', 1)
                  ELSE x END)
    ELSE string_split(coalesce(line, ''), ',') END AS f
  FROM order_export_lines
"""
_NON_BLANK = f"SELECT * FROM ({_SPLIT}) WHERE trim(line, {WS}) <> ''"
DROP_BLANK_LINES_SQL = f"SELECT export_file, line_no, line FROM ({_NON_BLANK})"
DROP_SHORT_ROWS_SQL = f"SELECT export_file, line_no, line FROM ({_NON_BLANK}) WHERE len(f) >= 9"
_NAMES = ("ID_Pedido", "Data_Pedido", "ID_Cliente", "Nome_Cliente", "Itens_Pedido", "Categoria",
          "Status_Entrega", "Cidade_Entrega", "Valor_Frete")
PARSE_ORDER_LINES_SQL = (
    "SELECT export_file, line_no, "
    + ", ".join(f"{_field(i + 1)} AS {n}" for i, n in enumerate(_NAMES))
    + f" FROM ({_NON_BLANK}) WHERE len(f) >= 9"
)
DROP_HEADER_ROWS_SQL = f"SELECT * FROM ({PARSE_ORDER_LINES_SQL}) WHERE upper(regexp_replace(ID_Pedido, '^' || chr(65279), '')) <> 'ID_PEDIDO'"
NORMALIZE_COLUMN_NAMES_SQL = "SELECT " + ", ".join(["export_file", "line_no"] + [f"{n} AS {n.lower()}" for n in _NAMES]) + f" FROM ({DROP_HEADER_ROWS_SQL})"
NORMALIZE_STRINGS_SQL = (
    "SELECT export_file, line_no, " + ", ".join(f"lower({n.lower()}) AS {n.lower()}" for n in _NAMES)
    + f" FROM ({NORMALIZE_COLUMN_NAMES_SQL})"
)
DROP_INVALID_ROWS_SQL = with_views("SELECT * FROM clean_orders", "clean_orders")
FILTER_CANCELLED_SQL = with_views("SELECT * FROM clean_orders WHERE status_entrega = 'cancelado'", "clean_orders")
FILTER_DELIVERED_SQL = with_views("SELECT * FROM clean_orders WHERE status_entrega = 'entregue'", "clean_orders")
PROJECT_CATEGORY_FREIGHT_SQL = with_views(
    "SELECT categoria, valor_frete FROM clean_orders WHERE status_entrega IN ('cancelado', 'entregue')", "clean_orders"
)
SUM_CANCELLED_FREIGHT_SQL = with_views(
    "SELECT categoria, round(sum(valor_frete), 2) AS total_frete FROM clean_orders WHERE status_entrega = 'cancelado' GROUP BY 1",
    "clean_orders",
)
SUM_DELIVERED_FREIGHT_SQL = with_views(
    "SELECT categoria, round(sum(valor_frete), 2) AS total_frete FROM clean_orders WHERE status_entrega = 'entregue' GROUP BY 1",
    "clean_orders",
)
UNION_TOTALS_SQL = with_views(
    """SELECT categoria, round(sum(valor_frete), 2) AS total_frete FROM clean_orders
    WHERE status_entrega IN ('cancelado', 'entregue') GROUP BY status_entrega, categoria""",
    "clean_orders",
)
