"""Order items: unpacking, catalog matching, price checks and baskets."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import items as it
from orderlake.functions.parse import is_finite
from orderlake.functions.text import remove_accents, strip_ws
from orderlake.operators.reports import DELIVERED, rounded_sum
from orderlake.session import ensure_checkpoint_dir


def explode_order_items(clean: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per item of every clean row (narrow: no shuffle).

    Entries are exploded first; each entry's parts are split once in their
    own projection and the item fields derived from them, all in
    code-generated projections.
    """
    entries = clean.select(
        "export_file", "line_no", *keep,
        F.posexplode(F.split(F.col("itens_pedido"), ";", -1)).alias("pos", "entry"),
    ).where(strip_ws(F.col("entry")) != "")
    parts = entries.select(
        "export_file", "line_no", *keep, (F.col("pos") + 1).cast("int").alias("item_no"), "entry",
        it.entry_parts(F.col("entry")).alias("parts"),
    )
    return parts.select(
        "export_file", "line_no", *keep, "item_no", *it.item_columns(F.col("entry"), F.col("parts"))
    )


def catalog_keyed(catalog: DataFrame) -> DataFrame:
    """The catalog with an upper-cased match key. The catalog is a small
    dimension table (a few hundred products); its Parquet size keeps it
    under the broadcast threshold, so joins to it do not shuffle items."""
    return catalog.select(
        F.upper(F.col("product_id")).alias("product_key"),
        F.col("product_id").alias("catalog_product_id"),
        "product_name",
        "category",
        "list_price",
        "weight_kg",
    )


def items_with_catalog(items: DataFrame, catalog: DataFrame) -> DataFrame:
    valid = items.where(F.col("valid")).withColumn("product_key", F.upper(F.col("product_id")))
    return valid.join(catalog_keyed(catalog), "product_key")


def items_with_catalog_report(items: DataFrame, catalog: DataFrame) -> DataFrame:
    m = items_with_catalog(items, catalog)
    return m.select(
        "export_file",
        "line_no",
        "item_no",
        F.col("catalog_product_id").alias("product_id"),
        "product_name",
        "category",
        "list_price",
        "unit_price",
        "quantity",
        (F.col("unit_price") / F.col("list_price")).alias("price_ratio"),
    )


def price_outliers(matched: DataFrame, band: float = 0.05) -> DataFrame:
    lo = F.col("list_price") * (1 - band) - 0.005
    hi = F.col("list_price") * (1 + band) + 0.005
    return matched.where((F.col("unit_price") < lo) | (F.col("unit_price") > hi)).select(
        "export_file", "line_no", "item_no", "product_id", "unit_price", "list_price", "price_ratio"
    )


def unknown_products(items: DataFrame, catalog: DataFrame) -> DataFrame:
    keys = catalog.select(F.upper(F.col("product_id")).alias("product_key"))
    valid = items.where(F.col("valid")).withColumn("product_key", F.upper(F.col("product_id")))
    unknown = valid.join(keys, "product_key", "left_anti")
    per_order = unknown.groupBy("product_id", "id_pedido").agg(F.count(F.lit(1)).alias("n"))
    return per_order.groupBy("product_id").agg(F.sum("n").alias("items"), F.count(F.lit(1)).alias("orders"))


def revenue_by_category_status(clean: DataFrame) -> DataFrame:
    """Units and merchandise revenue per (status, category).

    Every entry of every order becomes a row (an order always has entry 0,
    possibly empty), so orders are counted as entry-0 rows and units and
    revenue summed over valid items, all in one aggregation with partial
    aggregation right after the explode: one shuffle, no per-order step.
    """
    entries = clean.select(
        "status_entrega", "categoria",
        F.posexplode(F.split(F.col("itens_pedido"), ";", -1)).alias("pos", "entry"),
    )
    parts = entries.select("status_entrega", "categoria", "pos", "entry", it.entry_parts(F.col("entry")).alias("parts"))
    cols = parts.select(
        "status_entrega", "categoria", "pos",
        (strip_ws(F.col("entry")) != "").alias("real"),
        *it.item_columns(F.col("entry"), F.col("parts")),
    )
    ok = F.col("valid") & F.col("real")
    return cols.groupBy("status_entrega", "categoria").agg(
        F.count_if(F.col("pos") == 0).alias("orders"),
        F.coalesce(F.sum(F.when(ok, F.col("quantity").cast("bigint"))), F.lit(0)).cast("bigint").alias("units"),
        F.round(F.coalesce(F.sum(F.when(ok, F.col("unit_price") * F.col("quantity"))), F.lit(0.0)), 2).alias("revenue"),
    )


def order_value_summary(clean: DataFrame) -> DataFrame:
    parsed = it.parse_items(F.col("itens_pedido"))
    rows = clean.select(
        "export_file",
        "line_no",
        "id_pedido",
        F.size(parsed).alias("items"),
        F.size(F.filter(parsed, lambda x: ~x["valid"])).alias("invalid_items"),
        it.units(parsed).alias("units"),
        F.round(it.merchandise(parsed), 2).alias("merchandise"),
        "valor_frete",
    )
    denom = F.col("merchandise") + F.col("valor_frete")
    share = F.when(F.col("valor_frete").isNotNull() & (denom != 0), F.col("valor_frete") / denom)
    return rows.select("export_file", "line_no", "id_pedido", "items", "invalid_items", "units", "merchandise", share.alias("freight_share"))


def top_products_by_quantity(matched_delivered: DataFrame, k: int = 10) -> DataFrame:
    per = matched_delivered.groupBy("category", F.col("catalog_product_id").alias("product_id"), "product_name").agg(
        F.sum("quantity").alias("quantity")
    )
    w = Window.partitionBy("category").orderBy(F.desc("quantity"))
    return per.select("*", F.rank().over(w).alias("rank")).where(F.col("rank") <= k)


def _fold(c):
    """Accent-free, lower-case, stripped (inner spaces kept)."""
    return strip_ws(F.lower(remove_accents(c)))


def item_category_mismatch(matched: DataFrame) -> DataFrame:
    """Clean rows carrying a catalog product of a different (folded) category."""
    rows = matched.select(
        "export_file", "line_no", "id_pedido", "categoria", "category",
        ((F.col("categoria") == "") | (_fold(F.col("category")) != _fold(F.col("categoria")))).alias("differs"),
    )
    per_line = rows.groupBy("export_file", "line_no", "id_pedido", "categoria").agg(
        F.array_sort(F.collect_set("category")).alias("item_categories"), F.bool_or("differs").alias("any_diff")
    )
    return per_line.where(F.col("any_diff")).drop("any_diff").select(
        "export_file", "line_no", "id_pedido", "categoria", "item_categories"
    )


def freight_per_kg_by_category(current: DataFrame, catalog: DataFrame) -> DataFrame:
    """Delivered freight per kilogram, over orders whose every valid item has
    a catalog weight."""
    orders = current.where((F.col("status_entrega") == DELIVERED) & is_finite(F.col("valor_frete")))
    items = orders.select(
        "id_pedido", "categoria", "valor_frete",
        F.inline(F.filter(it.parse_items(F.col("itens_pedido")), lambda x: x["valid"])),
    ).withColumn("product_key", F.upper(F.col("product_id")))
    weights = catalog_keyed(catalog).select("product_key", "weight_kg")
    # category and freight ride along as grouping keys (they are fixed per
    # order), so one aggregation yields the per-order rows without a join back
    per_order = items.join(weights, "product_key", "left").groupBy("id_pedido", "categoria", "valor_frete").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count("weight_kg").alias("n_weighed"),
        F.sum(F.col("quantity") * F.col("weight_kg")).alias("kg"),
    )
    counted = per_order.where(F.col("n_items") == F.col("n_weighed"))
    return counted.groupBy("categoria").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("valor_frete").alias("total_frete"), F.sum("kg").alias("total_kg")
    ).select("categoria", "orders", "total_frete", "total_kg", (F.col("total_frete") / F.col("total_kg")).alias("frete_per_kg"))


def order_product_sets(current: DataFrame) -> DataFrame:
    """``id_pedido, products``: distinct upper-cased products of an order's
    valid items, sorted; orders without valid items are left out."""
    prods = F.array_sort(
        F.array_distinct(F.transform(F.filter(it.parse_items(F.col("itens_pedido")), lambda x: x["valid"]), lambda x: F.upper(x["product_id"])))
    )
    return current.select("id_pedido", prods.alias("products")).where(F.size("products") > 0)


def min_pair_support(n_orders: int, min_share: float = 0.00005) -> int:
    return max(2, math.ceil(min_share * n_orders))


def basket_inputs(sets: DataFrame, min_share: float = 0.00005) -> tuple[DataFrame, DataFrame, int, int]:
    """Materialise the product sets once (they feed several passes) and
    return ``(sets, singles, n_orders, min_support)``; ``singles`` counts the
    orders containing each product."""
    ensure_checkpoint_dir(sets.sparkSession)
    sets = sets.checkpoint()
    n = sets.count()
    singles = sets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("c"))
    return sets, singles, n, min_pair_support(n, min_share)


def frequent_product_pairs(sets: DataFrame, min_share: float = 0.00005, prepared=None) -> DataFrame:
    """Product pairs contained in at least max(2, ceil(min_share x N)) orders.

    A-priori pruning: only products that are frequent on their own can form a
    frequent pair, so each order's set is first cut to frequent products
    (a join with the frequent-product table). Pairs are generated inside
    each order and counted with map-side partial aggregation, so the shuffle
    carries distinct pairs per task, never the raw pair stream.
    """
    sets, singles, n, minsup = prepared or basket_inputs(sets, min_share)
    frequent = singles.where(F.col("c") >= minsup).select("product")
    exploded = sets.select("id_pedido", F.explode("products").alias("product"))
    pruned = exploded.join(frequent, "product").groupBy("id_pedido").agg(
        F.array_sort(F.collect_list("product")).alias("p")
    )
    k = F.size("p")
    pairs = pruned.where(k >= 2).select(
        F.explode(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(1), k - 1),
                    lambda i: F.transform(F.slice("p", i + 1, k), lambda b: F.struct(F.element_at("p", i).alias("a"), b.alias("b"))),
                )
            )
        ).alias("pair")
    )
    counts = pairs.groupBy(F.col("pair.a").alias("product_a"), F.col("pair.b").alias("product_b")).agg(
        F.count(F.lit(1)).alias("orders")
    )
    return counts.where(F.col("orders") >= minsup)


def product_association_rules(sets: DataFrame, min_share: float = 0.00005) -> DataFrame:
    """Both directions of every frequent pair, with support, confidence and lift."""
    prepared = basket_inputs(sets, min_share)
    sets, singles, n, _ = prepared
    pairs = frequent_product_pairs(sets, min_share, prepared)
    both = pairs.select(F.col("product_a").alias("antecedent"), F.col("product_b").alias("consequent"), "orders").unionByName(
        pairs.select(F.col("product_b").alias("antecedent"), F.col("product_a").alias("consequent"), "orders")
    )
    ante = singles.select(F.col("product").alias("antecedent"), F.col("c").alias("ca"))
    cons = singles.select(F.col("product").alias("consequent"), F.col("c").alias("cc"))
    r = both.join(ante, "antecedent").join(cons, "consequent")
    conf = F.col("orders") / F.col("ca")
    return r.select(
        "antecedent",
        "consequent",
        F.col("orders").alias("pair_orders"),
        (F.col("orders") / F.lit(n)).alias("support"),
        conf.alias("confidence"),
        (conf / (F.col("cc") / F.lit(n))).alias("lift"),
    )
