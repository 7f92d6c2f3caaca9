"""Export-file jobs: manifest reconciliation, daily intake, re-sent files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import files, ingest
from orderlake.plans.sqlbase import with_views
from orderlake.sources import tables


def export_file_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered files against the senders' manifest."""
    return files.export_file_reconciliation(tables.export_lines(spark, tables_dir), tables.export_files(spark, tables_dir))


def export_volume_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily files, lines and kept lines per sales channel."""
    outcomes = ingest.line_outcomes(tables.export_lines(spark, tables_dir))
    return files.export_volume_by_day(outcomes, tables.export_files(spark, tables_dir))


def resent_export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that are line-for-line copies of another file."""
    return files.resent_export_files(tables.export_lines(spark, tables_dir))


def sender_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel and sender: files, lines, kept share and rejects by reason."""
    outcomes = ingest.line_outcomes(tables.export_lines(spark, tables_dir))
    return files.sender_quality_report(outcomes, tables.export_files(spark, tables_dir))


SENDER_QUALITY_REPORT_SQL = with_views(
    """SELECT coalesce(m.channel, 'unknown') AS channel, coalesce(m.sender, 'unknown') AS sender,
           count(DISTINCT c.export_file) AS files, count(*) AS lines,
           count(*) FILTER (outcome = 'kept') AS kept,
           count(*) FILTER (outcome = 'kept') / count(*) AS kept_share,
           count(*) FILTER (outcome = 'blank') AS blank, count(*) FILTER (outcome = 'header') AS header,
           count(*) FILTER (outcome = 'short') AS short, count(*) FILTER (outcome = 'bad_date') AS bad_date,
           count(*) FILTER (outcome = 'bad_amount') AS bad_amount
    FROM classified_lines c LEFT JOIN export_files m USING (export_file) GROUP BY 1, 2""",
    "classified_lines",
)
EXPORT_FILE_RECONCILIATION_SQL = """
SELECT coalesce(m.export_file, l.export_file) AS export_file, m.export_file IS NOT NULL AS in_manifest,
       l.export_file IS NOT NULL AS delivered, coalesce(l.n, 0) AS lines, m.channel,
       epoch_us(m.received_at - m.exported_at) / 3.6e9 AS delay_hours
FROM export_files m FULL OUTER JOIN (SELECT export_file, count(*) AS n FROM order_export_lines GROUP BY 1) l
  ON m.export_file = l.export_file
"""
EXPORT_VOLUME_BY_DAY_SQL = with_views(
    """SELECT CAST(m.exported_at AS DATE) AS export_date, m.channel, count(*) AS files, sum(n) AS lines,
           sum(k) AS kept
    FROM (SELECT export_file, count(*) AS n, count(*) FILTER (outcome = 'kept') AS k FROM classified_lines GROUP BY 1) f
    JOIN export_files m USING (export_file) GROUP BY 1, 2""",
    "classified_lines",
)
RESENT_EXPORT_FILES_SQL = """
WITH f AS (SELECT export_file, count(*) AS n FROM order_export_lines GROUP BY 1)
SELECT a.export_file AS file_a, b.export_file AS file_b, a.n AS lines
FROM f a JOIN f b ON a.n = b.n AND a.export_file < b.export_file
WHERE (SELECT count(*) FROM order_export_lines x JOIN order_export_lines y
         ON x.line_no = y.line_no AND x.line = y.line
       WHERE x.export_file = a.export_file AND y.export_file = b.export_file) = a.n
"""
