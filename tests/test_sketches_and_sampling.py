"""Approximate jobs stay within their stated error against exact answers;
the sample is reproducible and within its stated bounds."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderlake.plans import analytics, common, orders


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_distinct_customers_within_five_percent(spark, folder):
    clean = common.clean(spark, folder)
    exact = {r.categoria: r.n for r in clean.groupBy("categoria").agg(F.countDistinct("id_cliente").alias("n")).collect()}
    got = {r.categoria: r.customers_estimate for r in analytics.approx_distinct_customers_by_category(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= max(0.05 * n, 1), k


def test_quantiles_within_rank_error(spark, folder):
    clean = common.clean(spark, folder)
    values = {}
    for r in clean.where(F.col("valor_frete").isNotNull()).select("status_entrega", "valor_frete").collect():
        if math.isfinite(r.valor_frete):
            values.setdefault(r.status_entrega, []).append(r.valor_frete)
    for r in analytics.approx_freight_quantiles(spark, folder).collect():
        vs = values[r.status_entrega]
        n = len(vs)
        assert r.n == n
        for q, v in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            assert sum(1 for x in vs if x <= v) >= (q - 0.01) * n
            assert sum(1 for x in vs if x < v) <= (q + 0.01) * n


def test_heavy_hitters(spark, folder):
    clean = common.clean(spark, folder)
    counts = Counter(r.id_cliente for r in clean.select("id_cliente").collect())
    n = sum(counts.values())
    got = {r.id_cliente: r.rows_estimate for r in analytics.approx_top_customers(spark, folder).collect()}
    for cid, c in counts.items():
        if c >= 0.01 * n:
            assert cid in got
        if c < 0.009 * n:
            assert cid not in got
    for cid, est in got.items():
        assert abs(est - counts[cid]) <= 0.001 * n


def test_stratified_sample_is_reproducible_and_bounded(spark, folder):
    a = orders.stratified_order_sample(spark, folder, seed=11)
    b = orders.stratified_order_sample(spark, folder, seed=11)
    ra, rb = sorted(map(tuple, a.collect())), sorted(map(tuple, b.collect()))
    assert ra == rb
    ids = [r[0] for r in ra]
    assert len(ids) == len(set(ids))
    cur = common.current(spark, folder)
    sizes = {r.status_entrega: r.n for r in cur.groupBy("status_entrega").agg(F.count(F.lit(1)).alias("n")).collect()}
    drawn = Counter(r[1] for r in ra)
    for s, n in sizes.items():
        lo = 0.01 * n - 3 * math.sqrt(0.0099 * n) - 1
        hi = 0.01 * n + 3 * math.sqrt(0.0099 * n) + 1
        assert lo <= drawn.get(s, 0) <= hi, s
    joined = a.join(cur.select("id_pedido", F.col("categoria").alias("c2")), "id_pedido")
    assert joined.count() == len(ids)
    assert joined.where(~F.col("categoria").eqNullSafe(F.col("c2"))).count() == 0
