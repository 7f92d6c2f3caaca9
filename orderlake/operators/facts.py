"""The sales fact table: items of current orders with product, customer and freight."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import items as it
from orderlake.operators.customers import customer_roster_history

FACT_COLUMNS = (
    "id_pedido", "item_no", "data_pedido", "status_entrega", "id_cliente", "segment", "home_city", "product_id",
    "category", "quantity", "merchandise", "frete_share",
)


def with_customer_at_order(orders: DataFrame, roster: DataFrame) -> DataFrame:
    """``orders`` with segment and home_city of the roster version that held when the
    order's day began (UTC); null where none did.

    Versions of one customer follow each other without overlap, so an order meets one
    at most. Orders are joined before their items are unpacked."""
    held = customer_roster_history(roster).select(
        "customer_id", "segment", "home_city",
        F.unix_micros("valid_from").alias("from"), F.unix_micros("valid_to").alias("to"),
    )
    day = F.unix_date("data_pedido").cast("long") * 86400 * 1_000_000
    holds = (F.col("from") <= day) & (F.col("to").isNull() | (F.col("to") > day))
    return orders.join(held, (F.upper("id_cliente") == F.col("customer_id")) & holds, "left").drop("customer_id", "from", "to")


def order_item_facts(current: DataFrame, roster: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per valid item of every current order (see :data:`FACT_COLUMNS`).

    merchandise is price times quantity. frete_share splits the order's freight over
    its items by merchandise, or equally if that is 0 for all, so the shares add up to
    it. Totals are taken within the order's own item list, without a shuffle."""
    orders = with_customer_at_order(current, roster)
    # the one-row generator keeps the item list from being parsed once per use
    parsed = orders.select("*", F.inline(F.array(F.struct(it.valid_items(it.parse_items(F.col("itens_pedido"))).alias("items"))))).where(
        F.size("items") > 0
    )
    rows = parsed.select(
        "id_pedido", "data_pedido", "status_entrega", "id_cliente", "segment", "home_city", "valor_frete",
        it.merchandise(F.col("items")).alias("total"), F.size("items").alias("n"), F.explode("items").alias("item"),
    )
    categories = catalog.groupBy(F.upper("product_id").alias("key")).agg(F.min_by("category", "product_id").alias("category"))
    merchandise = F.col("item.unit_price") * F.col("item.quantity")
    share = F.when(F.col("total") == 0, 1 / F.col("n")).otherwise(merchandise / F.when(F.col("total") != 0, F.col("total")))
    return (
        rows.withColumn("product_id", F.upper("item.product_id"))
        .join(categories, F.col("product_id") == F.col("key"), "left")
        .withColumns(
            {
                "item_no": F.col("item.item_no"), "quantity": F.col("item.quantity"), "merchandise": merchandise,
                "frete_share": F.col("valor_frete") * share,
            }
        )
        .select(*FACT_COLUMNS)
    )
