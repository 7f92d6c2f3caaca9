"""Products for each customer from what customers with similar orders chose."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.items import explode_order_items
from orderlake.session import ensure_checkpoint_dir

#: The similarity of all product pairs is held in each task: 200 MB at this size
MOST_PRODUCTS = 5000


def customer_baskets(current: DataFrame, products: DataFrame) -> DataFrame:
    """id_cliente and the places (see ``products``: product_id, place) of the different
    catalog products in all its current orders."""
    orders = current.where("id_cliente <> ''").select(F.lit("").alias("export_file"), F.lit(0).alias("line_no"), "id_cliente", "itens_pedido")
    items = explode_order_items(orders, keep=("id_cliente",)).where("valid")
    return (
        items.select("id_cliente", F.upper("product_id").alias("key")).distinct()
        .join(products.select(F.upper("product_id").alias("key"), "place"), "key")
        .groupBy("id_cliente").agg(F.collect_set("place").alias("basket"))
    )


def _chosen(baskets: pa.Array, n_products: int) -> np.ndarray:
    """A row per basket and a column per product: 1 where it is in the basket."""
    chosen = np.zeros((len(baskets), n_products))
    rows = np.repeat(np.arange(len(baskets)), np.diff(baskets.offsets.to_numpy()))
    chosen[rows, baskets.flatten().to_numpy()] = 1
    return chosen


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for i in range(0, b.num_rows, 1000):
            yield pa.RecordBatch.from_struct_array(pa.concat_arrays([b.slice(i, 1000).to_struct_array()]))


def shared_buyers(baskets: DataFrame, n_products: int) -> np.ndarray:
    """For each two products the number of customers that have both. Each task counts
    its own baskets; only their sums, a number for each pair, reach the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((n_products, n_products))
        for b in _slices(batches):
            chosen = _chosen(b.column("basket"), n_products)
            both += chosen.T @ chosen
        p, q = np.nonzero(both)
        yield pa.RecordBatch.from_arrays([pa.array(p, pa.int32()), pa.array(q, pa.int32()), pa.array(both[p, q].astype(np.int64))], ["p", "q", "n"])

    sums = baskets.select("basket").mapInArrow(count, "p int, q int, n long").groupBy("p", "q").agg(F.sum("n").alias("n")).toArrow()
    both = np.zeros((n_products, n_products))
    both[sums["p"].to_numpy(), sums["q"].to_numpy()] = sums["n"].to_numpy()
    return both


def product_recommendations(current: DataFrame, catalog: DataFrame, most: int = 5) -> DataFrame:
    """id_cliente, rank, product_id and score of up to ``most`` catalog products that the
    customer never ordered.

    Two products are as similar as the share of their buyers that they have in common
    (cosine), and a product scores the sum of its similarity to all that the customer
    has. Ties go to the smaller product_id."""
    names = sorted((r.product_id for r in catalog.select("product_id").limit(MOST_PRODUCTS + 1).collect()), key=str.encode)
    if len(names) > MOST_PRODUCTS:
        raise ValueError(f"more than {MOST_PRODUCTS} products: recommend from categories or a part of the catalog")
    spark = current.sparkSession
    products = spark.createDataFrame(list(zip(names, range(len(names)))), "product_id string, place int")
    ensure_checkpoint_dir(spark)
    baskets = customer_baskets(current, products).checkpoint()
    both = shared_buyers(baskets, len(names))
    norms = np.sqrt(np.maximum(both.diagonal(), 1))
    similarity = both / norms / norms[:, None]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in _slices(batches):
            chosen = _chosen(b.column("basket"), len(names))
            scores = np.where(chosen > 0, 0, np.round(chosen @ similarity, 9))
            best = np.argsort(-scores, axis=1, kind="stable")[:, :most]
            found = np.take_along_axis(scores, best, axis=1)
            row, rank = np.nonzero(found > 0)
            yield pa.RecordBatch.from_arrays(
                [
                    b.column("id_cliente").take(pa.array(row)), pa.array(rank + 1, pa.int32()),
                    pa.array([names[i] for i in best[row, rank]], pa.string()), pa.array(found[row, rank]),
                ],
                ["id_cliente", "rank", "product_id", "score"],
            )

    return baskets.mapInArrow(score, "id_cliente string, rank int, product_id string, score double")
