"""One catalog category for each order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import items as it
from orderlake.functions.text import fold_text


def resolve_order_categories(current: DataFrame, catalog: DataFrame) -> DataFrame:
    """``id_pedido, categoria, category, source``: the catalog's category for each order.

    It comes from the order's own label if that names a category in any spelling
    (``label``), else from the category that most of its valid items have (``items``,
    ties to the first by name), else it is null (``none``). Items are only unpacked for
    orders whose label says nothing. Spellings of one category count as one, written as
    the first of them by name."""
    names = catalog.groupBy(fold_text(F.col("category")).alias("folded")).agg(F.min("category").alias("name"))
    products = (
        catalog.groupBy(F.upper("product_id").alias("product"))
        .agg(fold_text(F.min_by("category", "product_id")).alias("folded"))
        .join(names, "folded")
        .select("product", F.col("name").alias("item_category"))
    )
    labels = names.where("folded <> ''").withColumnRenamed("name", "label")
    orders = current.select("id_pedido", "categoria", "itens_pedido", fold_text(F.col("categoria")).alias("folded")).join(labels, "folded", "left")
    bought = F.transform(it.valid_items(it.parse_items(F.col("itens_pedido"))), lambda x: F.upper(x["product_id"]))
    votes = (
        orders.select("id_pedido", "categoria", "label", F.explode_outer(F.when(F.col("label").isNull(), bought)).alias("product"))
        .join(products, "product", "left")
        .groupBy("id_pedido", "categoria", "label", "item_category")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    most = F.min(F.when(F.col("item_category").isNotNull(), F.struct((-F.col("n")).alias("n"), "item_category")))
    return votes.groupBy("id_pedido", "categoria", "label").agg(most["item_category"].alias("voted")).select(
        "id_pedido", "categoria", F.coalesce("label", "voted").alias("category"),
        F.when(F.col("label").isNotNull(), "label").when(F.col("voted").isNotNull(), "items").otherwise("none").alias("source"),
    )
