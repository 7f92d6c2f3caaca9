"""Identity clusters against a union-find over all linked pairs; models
against the simple baselines they must match."""

import math
import unicodedata

import pytest
from pyspark.sql import functions as F

from orderlake.operators.graph import customer_identity_clusters
from orderlake.plans import common, customers, models


def fold(s):
    if s is None:
        return None
    s = "".join(c for c in unicodedata.normalize("NFD", s) if not unicodedata.combining(c))
    return " ".join(s.lower().split())


def brute_clusters(rows):
    parent = {r["customer_id"]: r["customer_id"] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, a in enumerate(rows):
        for b in rows[i + 1:]:
            if fold(a["customer_name"]) != fold(b["customer_name"]):
                continue
            city = fold(a["home_city"]) is not None and fold(a["home_city"]) == fold(b["home_city"])
            if city or a["signup_date"] == b["signup_date"]:
                ra, rb = find(a["customer_id"]), find(b["customer_id"])
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for cid in parent:
        groups.setdefault(find(cid), []).append(cid)
    out = {}
    for members in groups.values():
        if len(members) >= 2:
            for m in members:
                out[m] = (min(members), len(members))
    return out


def test_chain_of_links(spark):
    # made-up customers: a-b share city, b-c share signup date, d is alone
    rows = [
        ("C1", "Ana Lima", "Recife", "2020-01-01"),
        ("C2", "ana  lima", "recife", "2021-05-05"),
        ("C3", "Ána Lima", None, "2021-05-05"),
        ("C4", "Ana Lima", "Natal", "2019-01-01"),
        ("C5", "Rui", None, "2019-01-01"),
    ]
    df = spark.createDataFrame(rows, "customer_id string, customer_name string, home_city string, signup_date string").withColumn(
        "signup_date", F.to_date("signup_date")
    )
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in customer_identity_clusters(df).collect()}
    assert got == {"C1": ("C1", 3), "C2": ("C1", 3), "C3": ("C1", 3)}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_roster_clusters_match_union_find(spark, data_root, folder_name):
    tables_dir = f"{data_root}/{folder_name}"
    cur = customers.customer_roster_current(spark, tables_dir)
    rows = [r.asDict() for r in cur.select("customer_id", "customer_name", "home_city", "signup_date").collect()]
    by_name = {}
    for r in rows:
        by_name.setdefault(fold(r["customer_name"]), []).append(r)
    expected = {}
    for group in by_name.values():
        expected.update(brute_clusters(group))
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in customers.customer_identity_clusters(spark, tables_dir).collect()}
    assert got == expected


def auc(labels, scores):
    pairs = sorted(zip(scores, labels))
    n, ranks, i = len(pairs), [0.0] * len(pairs), 0
    while i < n:
        j = i
        while j + 1 < n and pairs[j + 1][0] == pairs[i][0]:
            j += 1
        for k in range(i, j + 1):
            ranks[k] = (i + j) / 2 + 1
        i = j + 1
    pos = sum(1 for _, y in pairs if y)
    neg = n - pos
    return (sum(r for r, (_, y) in zip(ranks, pairs) if y) - pos * (pos + 1) / 2) / (pos * neg)


@pytest.mark.slow
def test_cancellation_model_not_worse_than_category_rate(spark, tables_dir):
    got = models.cancellation_model(spark, tables_dir).collect()
    assert all(0 <= r.p_cancel <= 1 for r in got)
    cur = common.current(spark, tables_dir)
    ex = cur.where(F.col("status_entrega").isin("entregue", "cancelado") & F.col("id_pedido").rlike("^[0-9]+$"))
    ex = ex.select("id_pedido", "categoria", (F.col("status_entrega") == "cancelado").alias("y"))
    train = ex.where(~F.col("id_pedido").rlike("[05]$"))
    test = ex.where(F.col("id_pedido").rlike("[05]$"))
    assert {r.id_pedido for r in got} == {r.id_pedido for r in test.select("id_pedido").collect()}
    rates = train.groupBy("categoria").agg(F.avg(F.col("y").cast("double")).alias("r"))
    overall = train.select(F.avg(F.col("y").cast("double"))).first()[0]
    base = test.join(rates, "categoria", "left").select("y", F.coalesce("r", F.lit(overall)).alias("s")).collect()
    assert auc([r.cancelled for r in got], [r.p_cancel for r in got]) >= auc([r.y for r in base], [r.s for r in base]) - 0.02


@pytest.mark.slow
def test_freight_model_not_worse_than_category_mean(spark, tables_dir):
    got = models.freight_model(spark, tables_dir).collect()
    rmse = math.sqrt(sum((r.valor_frete - r.predicted) ** 2 for r in got) / len(got))
    cur = common.current(spark, tables_dir)
    ex = cur.where(F.col("id_pedido").rlike("^[0-9]+$") & F.col("valor_frete").between(0, 1000) & ~F.isnan("valor_frete"))
    train = ex.where(~F.col("id_pedido").rlike("[05]$"))
    test = ex.where(F.col("id_pedido").rlike("[05]$"))
    means = train.groupBy("categoria").agg(F.avg("valor_frete").alias("m"))
    om = train.select(F.avg("valor_frete")).first()[0]
    base = test.join(means, "categoria", "left").select("valor_frete", F.coalesce("m", F.lit(om)).alias("p")).collect()
    base_rmse = math.sqrt(sum((r.valor_frete - r.p) ** 2 for r in base) / len(base))
    assert len(got) == len(base)
    assert rmse <= 1.02 * base_rmse


def test_segments_and_forecast_shapes(spark, tables_dir):
    seg = models.customer_segments_kmeans(spark, tables_dir)
    rows = seg.collect()
    assert len({r.id_cliente for r in rows}) == len(rows)
    assert {r.segment for r in rows} <= {0, 1, 2, 3}
    fc = models.daily_order_forecast(spark, tables_dir).collect()
    assert all(r.orders_forecast >= 0 for r in fc)
    per_cat = {}
    for r in fc:
        per_cat.setdefault(r.categoria, set()).add(r.forecast_date)
    assert all(len(d) == 14 for d in per_cat.values())
