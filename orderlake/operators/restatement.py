"""How late exports and status changes restate freight that was already reported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.parse import is_finite
from orderlake.operators.reports import CANCELLED, DELIVERED
from orderlake.operators.versions import with_manifest_time

DAY = 86400 * 1_000_000


def order_states(clean: DataFrame, manifest: DataFrame, *fields: str) -> DataFrame:
    """The states each order has had: id_pedido, ``fields``, and known_from and
    known_until, the microseconds since 1970 (UTC) between which a reader of the
    exports saw that state. known_from is null for files without an export time, which
    count as known from the start; known_until is null for today's state.

    Of the versions exported at one time only the last was ever seen. They are
    collapsed first, so an order has at most one row per export time when its rows are
    put in order, however often it was sent."""
    rows = with_manifest_time(clean, manifest)
    seen = rows.groupBy("id_pedido", F.unix_micros("exported_at").alias("known_from")).agg(
        F.max(F.struct("export_file", "line_no", *fields)).alias("last")
    )
    following = F.lead("known_from").over(Window.partitionBy("id_pedido").orderBy(F.col("known_from").asc_nulls_first()))
    return seen.select("id_pedido", *[F.col("last." + c) for c in fields], "known_from", following.alias("known_until"))


def freight_restatement(clean: DataFrame, manifest: DataFrame) -> DataFrame:
    """Freight per order month, status and category as known when the month closed (at
    its end, UTC) and as known today.

    A state counts for the close of its own order month if it was the one known then,
    so all months are settled in one pass over the states."""
    states = order_states(clean, manifest, "data_pedido", "status_entrega", "categoria", "valor_frete").where(
        F.col("status_entrega").isin(CANCELLED, DELIVERED) & F.col("data_pedido").isNotNull()
    )
    close = F.unix_date(F.add_months(F.trunc("data_pedido", "MM"), 1)).cast("long") * DAY
    known = F.coalesce(F.col("known_from") < close, F.lit(True))
    closed = known & F.coalesce(F.col("known_until") >= close, F.lit(True))
    today = F.col("known_until").isNull()
    freight = F.when(is_finite(F.col("valor_frete")), F.col("valor_frete"))

    def total(counts: Column) -> Column:
        return F.round(F.coalesce(F.sum(F.when(counts, freight)), F.lit(0.0)), 2)

    return (
        states.where(closed | today)
        .groupBy(F.date_format("data_pedido", "yyyy-MM").alias("order_month"), "status_entrega", "categoria")
        .agg(
            F.count_if(closed).alias("closed_orders"), total(closed).alias("closed_frete"),
            F.count_if(today).alias("current_orders"), total(today).alias("current_frete"),
        )
        .withColumn("restated_frete", F.round(F.col("current_frete") - F.col("closed_frete"), 2))
    )
