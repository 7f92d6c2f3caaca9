"""Customer identity clusters: connected components of attribute links.

Two customers are linked when their folded names match and either their
folded home cities (non-null) or their signup dates match. Instead of
emitting every linked pair, each customer joins at most two *groups*
(name+city, name+signup date) and links to the smallest customer in each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.text import fold_text
from orderlake.operators.components import connected_components


def identity_groups(customers: DataFrame) -> DataFrame:
    """``customer_id, grp``: the link groups of each customer, keeping only
    groups with two or more customers."""
    name = fold_text(F.col("customer_name"))
    city = fold_text(F.col("home_city"))
    by_city = F.when(city.isNotNull() & name.isNotNull(), F.concat_ws("\u0001", F.lit("city"), name, city))
    by_signup = F.when(
        F.col("signup_date").isNotNull() & name.isNotNull(),
        F.concat_ws("\u0001", F.lit("signup"), name, F.col("signup_date").cast("string")),
    )
    members = customers.select(
        "customer_id", F.explode(F.array_compact(F.array(by_city, by_signup))).alias("grp")
    ).dropDuplicates()
    big = members.groupBy("grp").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2).select("grp")
    return members.join(big, "grp", "left_semi")


def group_components(members: DataFrame) -> DataFrame:
    """``customer_id, label``: the smallest customer id reachable through
    shared groups. Each member links to the smallest of its group."""
    first = members.groupBy("grp").agg(F.min("customer_id").alias("b"))
    links = members.join(first, "grp").select(F.col("customer_id").alias("a"), "b")
    return connected_components(links).select(F.col("node").alias("customer_id"), F.col("component").alias("label"))


def customer_identity_clusters(roster_current: DataFrame) -> DataFrame:
    labels = group_components(identity_groups(roster_current))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        "customer_id", F.col("label").alias("cluster_id"), "cluster_size"
    )
