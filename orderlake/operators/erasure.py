"""Remove the identity of customers from raw export lines and the roster."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.csvline import field, raw_fields
from orderlake.functions.text import clean_text

CLIENT, NAME, FIELDS = 2, 3, 9


def without_customer(line: Column) -> Column:
    """The line with its customer id and name emptied and nothing after its ninth field,
    which may repeat them. The other fields stay as written, so cleaning gives the line
    the same outcome and the same order."""
    kept = F.slice(raw_fields(line), 1, FIELDS)
    return F.array_join(F.transform(kept, lambda text, i: F.when(i.isin(CLIENT, NAME), "").otherwise(text)), ",")


def erase_customers(lines: DataFrame, expired: DataFrame) -> DataFrame:
    """``export_file, line_no, line, erased`` for every export line, rejected ones too.
    Lines of customers in ``expired`` (distinct id_cliente, as cleaned) lose their
    identity; all others stay byte for byte."""
    gone = expired.select(F.col("id_cliente").alias("client"), F.lit(True).alias("gone"))
    erased = F.coalesce("gone", F.lit(False))
    return (
        lines.select("export_file", "line_no", "line", clean_text(field(raw_fields(F.col("line")), CLIENT)).alias("client"))
        .join(gone, "client", "left")
        .select("export_file", "line_no", F.when(erased, without_customer(F.col("line"))).otherwise(F.col("line")).alias("line"), erased.alias("erased"))
    )


def roster_without(roster: DataFrame, expired: DataFrame) -> DataFrame:
    """The roster without all versions of the customers in ``expired``."""
    return roster.join(expired, clean_text(roster["customer_id"]) == expired["id_cliente"], "left_anti")
