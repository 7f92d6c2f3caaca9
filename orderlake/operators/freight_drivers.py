"""What moves freight totals: sales channels, rows counted too often, and orders that
could have shared a shipment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.parse import is_finite
from orderlake.operators.ingest import ORDER_FIELDS
from orderlake.operators.reports import COUNTED_STATUSES, DELIVERED, rounded_sum
from orderlake.operators.versions import latest_order_state

CONTENT = ORDER_FIELDS[1:]


def freight_by_channel_month(clean: DataFrame, manifest: DataFrame) -> DataFrame:
    """Orders and freight per sales channel, order month and counted status, with the
    change from the calendar month before (a month without rows counts as 0). Files
    missing from ``manifest`` belong to the channel ``unknown``.

    Rows are summed per file first, so only those sums meet the manifest."""
    counted = clean.where(F.col("status_entrega").isin(*COUNTED_STATUSES) & F.col("data_pedido").isNotNull())
    freight = F.when(is_finite(F.col("valor_frete")), F.col("valor_frete"))
    per_file = counted.groupBy("export_file", F.trunc("data_pedido", "MM").alias("month"), "status_entrega").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(freight).alias("frete")
    )
    channel = F.coalesce("channel", F.lit("unknown")).alias("channel")
    totals = (
        per_file.join(manifest.select("export_file", "channel"), "export_file", "left")
        .groupBy(channel, "month", "status_entrega")
        .agg(F.sum("orders").alias("orders"), F.coalesce(rounded_sum("frete"), F.lit(0.0)).alias("total_frete"))
    )
    # one row per month: a window holds as many rows as the calendar has months
    months = Window.partitionBy("channel", "status_entrega").orderBy("month")
    follows = F.lag("month").over(months) == F.add_months("month", -1)

    def change(total: str) -> Column:
        return F.col(total) - F.when(follows, F.lag(total).over(months)).otherwise(0)

    return totals.select(
        "channel", F.date_format("month", "yyyy-MM").alias("order_month"), "status_entrega", "orders", "total_frete",
        change("orders").alias("orders_change"), F.round(change("total_frete"), 2).alias("frete_change"),
    )


def freight_overcount_causes(clean: DataFrame, manifest: DataFrame) -> DataFrame:
    """Rows and freight of the freight report by the reason they are in it.

    ``once``      the last version of an order
    ``double``    the same, but an order with a smaller id has the same content
    ``copy``      a repetition of its order's last version
    ``outdated``  an earlier version with other content

    Last versions are added to the clean rows and equal rows counted together, which
    shows what repeats a last version without gathering the rows of any one order."""
    counted = F.col("status_entrega").isin(*COUNTED_STATUSES)
    last = latest_order_state(clean, manifest).where(counted).select(*ORDER_FIELDS)
    both = clean.where(counted).select(*ORDER_FIELDS, F.lit(0).alias("last")).unionByName(last.withColumn("last", F.lit(1)))
    alike = both.groupBy(*ORDER_FIELDS).agg(F.max("last").alias("is_last"), F.count_if(F.col("last") == 0).alias("n"))
    per_content = alike.groupBy(*CONTENT).agg(
        F.sum("is_last").alias("ids"),
        F.sum(F.when(F.col("is_last") == 1, F.col("n") - 1).otherwise(0)).alias("copies"),
        F.sum(F.when(F.col("is_last") == 0, F.col("n")).otherwise(0)).alias("outdated"),
    )
    ids = F.col("ids")
    causes = {"once": F.least(ids, F.lit(1)), "double": F.greatest(ids - 1, F.lit(0)), "copy": F.col("copies"), "outdated": F.col("outdated")}
    split = F.array(*[F.struct(F.lit(name).alias("cause"), n.cast("long").alias("n")) for name, n in causes.items()])
    return (
        per_content.select("status_entrega", "categoria", "valor_frete", F.inline(split))
        .where("n > 0")
        .groupBy("status_entrega", "categoria", "cause")
        .agg(F.sum("n").alias("rows"), rounded_sum(F.col("valor_frete") * F.col("n")).alias("total_frete"))
    )


def combined_shipment_savings(current: DataFrame, days: int = 2) -> DataFrame:
    """Delivered orders of one customer to one city that could have travelled together,
    and the freight saved if only the dearest of them had been paid.

    A shipment takes all orders up to ``days`` after its first; the next one starts at
    the earliest date left. Orders are summed per day first. The days of a customer and
    city are then packed within one row, which the calendar bounds."""
    frete = F.col("valor_frete")
    usable = current.where(
        (F.col("status_entrega") == DELIVERED) & (F.col("id_cliente") != "") & (F.col("cidade_entrega") != "")
        & F.col("data_pedido").isNotNull() & is_finite(frete) & (frete >= 0)
    )
    per_day = usable.groupBy("id_cliente", "cidade_entrega", F.unix_date("data_pedido").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(frete).alias("frete"), F.max(frete).alias("dearest")
    )
    routes = (
        per_day.groupBy("id_cliente", "cidade_entrega")
        .agg(F.sort_array(F.collect_list(F.struct("day", "orders", "frete", "dearest"))).alias("dates"), F.sum("orders").alias("n"))
        .where("n > 1")
    )
    starts = F.aggregate(
        "dates",
        F.array().cast("array<int>"),
        lambda found, d: F.when(d["day"] <= F.try_element_at(found, F.lit(-1)) + days, found).otherwise(F.concat(found, F.array(d["day"]))),
    )
    shipments = routes.select("id_cliente", "cidade_entrega", "dates", F.explode(starts).alias("start")).select(
        "id_cliente", "cidade_entrega", F.date_from_unix_date("start").alias("ship_start"),
        F.filter("dates", lambda d: d["day"].between(F.col("start"), F.col("start") + days)).alias("dates"),
    )
    total = F.aggregate("dates", F.lit(0.0), lambda t, d: t + d["frete"])
    return shipments.select(
        "id_cliente", "cidade_entrega", "ship_start",
        F.aggregate("dates", F.lit(0).cast("long"), lambda n, d: n + d["orders"]).alias("orders"),
        F.round(total, 2).alias("total_frete"), F.round(total - F.array_max("dates.dearest"), 2).alias("saved_frete"),
    ).where("orders > 1")
