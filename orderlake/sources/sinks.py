"""Sinks: the CSV report folder and Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def two_decimals(col: Column) -> Column:
    """Text of a total with exactly two decimals; NULL stays NULL."""
    return F.when(col.isNotNull(), F.format_string("%.2f", col))


def format_report_lines(totals: DataFrame, key: str = "categoria", value: str = "total_frete") -> DataFrame:
    """Render totals as ``key,total`` CSV lines (column ``value``), quoting a
    key only where it needs it and printing the total with two decimals."""
    return totals.select(
        F.to_csv(
            F.struct(F.col(key), two_decimals(F.col(value)).alias(value)),
            {"escape": '"', "emptyValue": "", "nullValue": ""},
        ).alias("value")
    )


def write_csv_report(report: DataFrame, path: str, money_columns: tuple[str, ...] = ("total_frete",)) -> None:
    """Write a report as a folder of CSV files with a header.

    Money columns are printed with two decimals; fields are quoted with
    ``"`` only where needed (``""`` for a quote inside); an empty string is
    written as nothing. A report is one row per group, so it is written as
    a single file.
    """
    out = report.select(
        *[two_decimals(F.col(c)).alias(c) if c in money_columns else F.col(c) for c in report.columns]
    )
    (
        out.coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("emptyValue", "")
        .option("nullValue", "")
        .csv(path)
    )


def write_parquet_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as a Parquet table, replacing only the partitions it
    holds (dynamic partition overwrite) so that reruns never duplicate rows."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
