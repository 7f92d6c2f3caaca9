"""Jobs over the raw export lines: clean orders and line outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import ingest
from orderlake.plans.sqlbase import with_views
from orderlake.sources.tables import export_lines


def clean_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, normalised order rows, one per kept export line."""
    return ingest.clean_orders(export_lines(spark, tables_dir))


def line_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export line with whether it was kept and, if not, why."""
    return ingest.line_outcomes(export_lines(spark, tables_dir))


def write_quarantine(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Write the rejected lines (text and reason) as a Parquet table
    partitioned by reason; returns the table read back."""
    rejected = ingest.quarantined_lines(export_lines(spark, tables_dir))
    rejected.write.mode("overwrite").partitionBy("outcome").parquet(path)
    return spark.read.parquet(path)


def outcome_counts_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file, lines kept and dropped for each reason."""
    return ingest.outcome_counts_by_file(export_lines(spark, tables_dir))


CLEAN_ORDERS_SQL = with_views("SELECT * FROM clean_orders", "clean_orders")
LINE_OUTCOMES_SQL = with_views("SELECT export_file, line_no, outcome FROM classified_lines", "classified_lines")
OUTCOME_COUNTS_BY_FILE_SQL = with_views(
    "SELECT export_file, outcome, count(*) AS lines FROM classified_lines GROUP BY 1, 2",
    "classified_lines",
)
