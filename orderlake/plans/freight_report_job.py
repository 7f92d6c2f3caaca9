"""The freight report as a file-to-file job.

    python -m orderlake.plans.freight_report_job --input LINES --output REPORT_DIR

``LINES`` is either a Parquet table of export lines (``export_file,
line_no, line``) or, with ``--text``, a folder of raw CSV export files. The
report is a folder of CSV files headed ``categoria,total_frete`` (or with
``--with-status``, ``status_entrega,categoria,total_frete``); ``--strict``
refuses to write when a counted order has no freight value.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import ingest, reports
from orderlake.sources.sinks import write_csv_report
from orderlake.sources.tables import spread_partitions
from orderlake.sources.text_files import text_lines


def read_lines(spark: SparkSession, path: str, text: bool = False) -> DataFrame:
    if text:
        return text_lines(spark, path).withColumn("line_no", F.lit(None).cast("long"))  # no report needs it
    return spread_partitions(spark.read.parquet(path))


def run(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    text: bool = False,
    with_status: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Clean the lines at ``input_path`` and write the report to ``output_path``.
    Returns the report as written."""
    clean = ingest.clean_orders(read_lines(spark, input_path, text))
    if strict:
        report = reports.freight_report_strict(clean)
        if not with_status:
            report = report.select("categoria", "total_frete")
        # a missing freight must fail the job here, while the last report still stands
        report = report.persist()
        report.count()
    else:
        report = reports.freight_report(clean, include_status=with_status)
    write_csv_report(report, output_path)
    return report


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(description="Freight per category for cancelled and delivered orders.")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--text", action="store_true", help="input is a folder of raw CSV export files")
    p.add_argument("--with-status", action="store_true")
    p.add_argument("--strict", action="store_true")
    args = p.parse_args(argv)
    spark = SparkSession.builder.appName("freight_report").getOrCreate()
    run(spark, args.input, args.output, args.text, args.with_status, args.strict)
    spark.stop()


if __name__ == "__main__":
    main()
