"""Frequent product pairs and rules against counting every pair in Python."""

import itertools
import math
from collections import Counter

import pytest

from orderlake.operators import items as io
from orderlake.plans import common, items


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_pairs_and_rules_match_brute_force(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    sets = [set(r.products) for r in io.order_product_sets(common.current(spark, folder)).collect()]
    n = len(sets)
    minsup = max(2, math.ceil(0.00005 * n))
    pair_counts = Counter(p for s in sets for p in itertools.combinations(sorted(s), 2))
    want = {k: v for k, v in pair_counts.items() if v >= minsup}
    got = {(r.product_a, r.product_b): r.orders for r in items.frequent_product_pairs(spark, folder).collect()}
    assert got == want
    single = Counter(p for s in sets for p in s)
    rules = items.product_association_rules(spark, folder).collect()
    assert len(rules) == 2 * len(want)
    for r in rules:
        key = tuple(sorted((r.antecedent, r.consequent)))
        assert r.pair_orders == want[key]
        assert r.support == pytest.approx(r.pair_orders / n)
        assert r.confidence == pytest.approx(r.pair_orders / single[r.antecedent])
        assert r.lift == pytest.approx(r.confidence / (single[r.consequent] / n))
