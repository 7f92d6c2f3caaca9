"""Freight per kilogram against a plain-Python pass over current orders."""

import math
import re

import pytest
from pyspark.sql import functions as F

from orderlake.plans import common, items
from orderlake.sources import tables


def python_items(itens):
    out = []
    for e in itens.split(";"):
        if e.strip() == "":
            continue
        p = [x.strip() for x in e.split(":")]
        price_ok = len(p) > 1 and re.fullmatch(r"[0-9]+(\.[0-9]+)?", p[1])
        q = int(p[2]) if len(p) > 2 and re.fullmatch(r"[0-9]+", p[2]) and 1 <= int(p[2]) <= 2147483647 else None
        if len(p) == 3 and price_ok and q is not None:
            out.append((p[0].upper(), q))
    return out


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_matches_python(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    weight = {r.product_id.upper(): r.weight_kg for r in tables.product_catalog(spark, folder).collect()}
    want = {}
    for r in common.current(spark, folder).where(F.col("status_entrega") == "entregue").collect():
        v = r.valor_frete
        if v is None or math.isnan(v) or math.isinf(v):
            continue
        its = python_items(r.itens_pedido)
        if not its or any(weight.get(pid) is None for pid, _ in its):
            continue
        o, f, k = want.get(r.categoria, (0, 0.0, 0.0))
        want[r.categoria] = (o + 1, f + v, k + sum(q * weight[pid] for pid, q in its))
    got = {r.categoria: r for r in items.freight_per_kg_by_category(spark, folder).collect()}
    assert set(got) == set(want)
    for c, (o, f, k) in want.items():
        assert got[c].orders == o
        assert got[c].total_frete == pytest.approx(f)
        assert got[c].total_kg == pytest.approx(k)
        assert got[c].frete_per_kg == pytest.approx(f / k)
