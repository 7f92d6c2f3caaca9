"""Parse the packed ``itens_pedido`` list: ``product:price:qty`` entries
joined by ``;``.

Two forms are offered. :func:`item_columns` works on one exploded entry
per row (plain, code-generated projections); it is what item-level jobs
use. :func:`parse_items` keeps the items as an array inside the order row,
for per-order metrics that then need no explode and no shuffle; its
lambdas are staged so that each entry is split and converted once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.functions.text import strip_ws

# A plain decimal unit price, and a quantity of digits.
PRICE_RE = r"^[0-9]+(\.[0-9]+)?$"
QTY_RE = r"^[0-9]+$"
MAX_INT = 2147483647


def entry_parts(entry: Column) -> Column:
    """The ``:``-separated parts of one entry, each stripped."""
    return F.transform(F.split(entry, ":", -1), lambda p: strip_ws(p))


def unit_price(text: Column) -> Column:
    return F.when(text.rlike(PRICE_RE), text.cast("double"))


def quantity(text: Column) -> Column:
    """Digits with a value from 1 to 2147483647, else NULL."""
    num = F.when(text.rlike(QTY_RE), text.try_cast("decimal(38,0)"))
    return F.when((num >= 1) & (num <= MAX_INT), num.cast("int"))


def item_columns(entry: Column, parts: Column) -> list[Column]:
    """Item fields of one exploded entry whose ``parts`` are already computed."""
    price = unit_price(F.get(parts, 1))
    qty = quantity(F.get(parts, 2))
    return [
        F.get(parts, 0).alias("product_id"),
        price.alias("unit_price"),
        qty.alias("quantity"),
        ((F.size(parts) == 3) & price.isNotNull() & qty.isNotNull()).alias("valid"),
    ]


def parse_items(itens: Column) -> Column:
    """``array<struct<item_no, product_id, unit_price, quantity, valid>>``.

    ``item_no`` counts every entry; entries empty after stripping give no
    item."""
    staged = F.transform(
        F.split(itens, ";", -1),
        lambda e, i: F.struct((i + 1).alias("item_no"), (strip_ws(e) == "").alias("blank"), entry_parts(e).alias("parts")),
    )
    converted = F.transform(
        F.filter(staged, lambda x: ~x["blank"]),
        lambda x: F.struct(
            x["item_no"].alias("item_no"),
            F.get(x["parts"], 0).alias("product_id"),
            unit_price(F.get(x["parts"], 1)).alias("unit_price"),
            quantity(F.get(x["parts"], 2)).alias("quantity"),
            (F.size(x["parts"]) == 3).alias("three"),
        ),
    )
    return F.transform(
        converted,
        lambda x: F.struct(
            x["item_no"].cast("int").alias("item_no"),
            x["product_id"].alias("product_id"),
            x["unit_price"].alias("unit_price"),
            x["quantity"].alias("quantity"),
            (x["three"] & x["unit_price"].isNotNull() & x["quantity"].isNotNull()).alias("valid"),
        ),
    )


def valid_items(items: Column) -> Column:
    return F.filter(items, lambda x: x["valid"])


def units(items: Column) -> Column:
    """Sum of quantities of valid items (0 when none)."""
    return F.aggregate(valid_items(items), F.lit(0).cast("bigint"), lambda acc, x: acc + x["quantity"].cast("bigint"))


def merchandise(items: Column) -> Column:
    """Sum of unit_price x quantity of valid items (0 when none), unrounded."""
    return F.aggregate(valid_items(items), F.lit(0.0), lambda acc, x: acc + x["unit_price"] * x["quantity"])
