"""Freight totals per category for cancelled and delivered orders.

Written as two branches (filter cancelled and delivered, sum each,
concatenate) the report scans and shuffles twice. Here both totals come out
of a single aggregation keyed by ``(status_entrega, categoria)``: one scan,
one shuffle, partial sums on the map side so a hot category costs one row
per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CANCELLED = "cancelado"
DELIVERED = "entregue"
IN_TRANSIT = "em_transito"
COUNTED_STATUSES = (CANCELLED, DELIVERED)
KNOWN_STATUSES = (DELIVERED, CANCELLED, IN_TRANSIT)


def rounded_sum(col: str | Column) -> Column:
    """Sum skipping NULLs, rounded once to two decimals; NULL when every
    value is NULL, NaN or infinite when a summed value makes it so."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(F.sum(c), 2)


def filter_status(orders: DataFrame, status: str) -> DataFrame:
    """Orders whose cleaned status is exactly ``status``."""
    return orders.where(F.col("status_entrega") == status)


def project_category_freight(orders: DataFrame) -> DataFrame:
    return orders.select("categoria", "valor_frete")


def sum_freight_by_category(orders: DataFrame) -> DataFrame:
    """``categoria, total_frete`` over the given orders."""
    return orders.groupBy("categoria").agg(rounded_sum("valor_frete").alias("total_frete"))


def union_totals(*totals: DataFrame) -> DataFrame:
    """Concatenate totals without merging or deduplicating (UNION ALL)."""
    out = totals[0]
    for t in totals[1:]:
        out = out.unionByName(t)
    return out


def freight_report_by_status(orders: DataFrame, statuses: tuple[str, ...] = COUNTED_STATUSES) -> DataFrame:
    """``status_entrega, categoria, total_frete`` in one aggregation."""
    return (
        orders.where(F.col("status_entrega").isin(*statuses))
        .groupBy("status_entrega", "categoria")
        .agg(rounded_sum("valor_frete").alias("total_frete"))
    )


def freight_report(orders: DataFrame, include_status: bool = False) -> DataFrame:
    """Total freight per category for cancelled and for delivered orders.

    Without the status column a category may appear twice, once per status,
    exactly as in the two-column report file.
    """
    by_status = freight_report_by_status(orders)
    return by_status if include_status else by_status.select("categoria", "total_frete")


def freight_report_strict(orders: DataFrame) -> DataFrame:
    """As ``freight_report_by_status``, but evaluation fails when a counted
    order has no freight value, so no report can be written from it.

    The check rides on the same aggregation (a count of NULL amounts per
    group) and raises inside the filter, which column pruning cannot drop.
    """
    agg = (
        orders.where(F.col("status_entrega").isin(*COUNTED_STATUSES))
        .groupBy("status_entrega", "categoria")
        .agg(
            rounded_sum("valor_frete").alias("total_frete"),
            F.count_if(F.col("valor_frete").isNull()).alias("missing"),
        )
    )
    message = F.concat(
        F.lit("freight_report_strict: "),
        F.col("missing").cast("string"),
        F.lit(" counted order(s) with empty valor_frete in status '"),
        F.col("status_entrega"),
        F.lit("', categoria '"),
        F.col("categoria"),
        F.lit("'"),
    )
    checked = agg.where(F.when(F.col("missing") > 0, F.raise_error(message)).otherwise(F.lit(True)))
    return checked.select("status_entrega", "categoria", "total_frete")
