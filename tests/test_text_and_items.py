"""Text folding and item parsing against plain-Python statements of the rules."""

import re
import unicodedata

from pyspark.sql import functions as F

from orderlake.functions import text
from orderlake.operators import items as items_op


def py_fold(s):
    s = "".join(c for c in unicodedata.normalize("NFD", s) if not unicodedata.combining(c))
    return " ".join(s.lower().split())


SAMPLES = [
    "  Eletrônicos ",
    "ELETRÔNICOS",
    "eletronicos",
    "Cama,  Mesa e\tBanho",
    "Informática",
    "São Paulo",
    "Ação  Çedilha",
    "",
    "pet shop",
    "Ñandú ÿ",
]


def test_fold_matches_python(spark):
    df = spark.createDataFrame([(s,) for s in SAMPLES], "s string")
    got = [r.f for r in df.select(text.fold_text(F.col("s")).alias("f")).collect()]
    assert got == [py_fold(s) for s in SAMPLES]


def test_strip_matches_python_strip(spark):
    raw = ["  x 　", "\t\r\n y\u0085", "﻿z ", "  "]
    df = spark.createDataFrame([(s,) for s in raw], "s string")
    got = [r.t for r in df.select(text.strip_ws(F.col("s")).alias("t")).collect()]
    assert got == [s.strip() for s in raw]


def py_items(itens):
    out = []
    for i, entry in enumerate(itens.split(";")):
        if entry.strip() == "":
            continue
        parts = [p.strip() for p in entry.split(":")]
        price = float(parts[1]) if len(parts) > 1 and re.fullmatch(r"[0-9]+(\.[0-9]+)?", parts[1]) else None
        qty = None
        if len(parts) > 2 and re.fullmatch(r"[0-9]+", parts[2]) and 1 <= int(parts[2]) <= 2147483647:
            qty = int(parts[2])
        valid = len(parts) == 3 and price is not None and qty is not None
        out.append((i + 1, parts[0], price, qty, valid))
    return out


ITEM_LISTS = [
    "inf001:10.5:2",
    "inf001:10.5:2;mod002:3:1",
    "a:1.5",
    "a:1.5:2:9",
    "a: 2.50 : 3 ",
    "a:-1:2",
    "a:1e3:2",
    "a:1.:2",
    "a:1:0",
    "a:1:2147483648",
    "a:1:99999999999999999999999999999999999999999",
    ";;a:1:1;",
    "",
    "x",
    "a::1",
]


def test_item_parsing_matches_python(spark):
    clean = spark.createDataFrame(
        [("f", i, s) for i, s in enumerate(ITEM_LISTS)], "export_file string, line_no bigint, itens_pedido string"
    )
    got = {}
    for r in items_op.explode_order_items(clean).collect():
        got.setdefault(r.line_no, []).append((r.item_no, r.product_id, r.unit_price, r.quantity, r.valid))
    for i, s in enumerate(ITEM_LISTS):
        assert sorted(got.get(i, [])) == py_items(s), s


def test_order_value_summary_matches_python(spark):
    clean = spark.createDataFrame(
        [("f", i, str(i), s, 10.0) for i, s in enumerate(ITEM_LISTS)],
        "export_file string, line_no bigint, id_pedido string, itens_pedido string, valor_frete double",
    )
    rows = {r.line_no: r for r in items_op.order_value_summary(clean).collect()}
    for i, s in enumerate(ITEM_LISTS):
        its = py_items(s)
        valid = [x for x in its if x[4]]
        r = rows[i]
        assert r.items == len(its)
        assert r.invalid_items == len(its) - len(valid)
        assert r.units == sum(x[3] for x in valid)
        assert abs(r.merchandise - round(sum(x[2] * x[3] for x in valid), 2)) < 1e-6
