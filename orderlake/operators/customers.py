"""Customer-level jobs: roster versions and per-customer order metrics.

One wholesale customer can hold a large share of all orders, so nothing
here runs a window over all orders of a customer. Per-customer sequences
(roster versions, running totals) are range-partitioned so one customer
spans several tasks; the remaining windows run over per-customer-per-day
aggregates (bounded by the calendar), per-category tables, or the few rows
of a top-k; global ranks use a range-partitioned histogram.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.items import merchandise, parse_items
from orderlake.functions.parse import is_finite
from orderlake.functions.text import normalize_name
from orderlake.operators.analytics import delivered, order_month
from orderlake.operators.reports import CANCELLED, DELIVERED, rounded_sum
from orderlake.session import ensure_checkpoint_dir

ROSTER_COLUMNS = ("customer_id", "customer_name", "home_city", "state", "segment", "signup_date", "updated_at")
# Order of a customer's versions: updated_at, then name, then city (NULL
# smallest), then the remaining columns so that the order is total.
ROSTER_VERSION_ORDER = ("updated_at", "customer_name", "home_city", "state", "segment", "signup_date")


def roster_distinct_rows(roster: DataFrame) -> DataFrame:
    """Exact repeat rows of the roster counted once."""
    return roster.select(*ROSTER_COLUMNS).dropDuplicates()


def customer_roster_current(roster: DataFrame) -> DataFrame:
    """The current version of each customer and its number of distinct rows."""
    rows = roster_distinct_rows(roster)
    last = F.max(F.struct(*[F.col(c) for c in ROSTER_VERSION_ORDER]))
    agg = rows.groupBy("customer_id").agg(last.alias("cur"), F.count(F.lit(1)).alias("versions"))
    return agg.select(
        "customer_id", *[F.col("cur." + c).alias(c) for c in ROSTER_COLUMNS[1:]], "versions"
    )


def roster_versions(roster: DataFrame) -> DataFrame:
    """Distinct roster rows with ``seq`` (version number in version order)
    and ``previous`` (the home city of the version before). Numbered with a
    range-partitioned sequence, so a customer with very many versions is
    spread over several tasks."""
    from orderlake.operators.ranking import sequence_within_key

    return sequence_within_key(roster_distinct_rows(roster), "customer_id", list(ROSTER_VERSION_ORDER), "home_city")


def customer_roster_history(roster: DataFrame) -> DataFrame:
    """Distinct roster rows as validity intervals per customer: a version is
    valid from its ``updated_at`` until the next version's."""
    versions = roster_versions(roster)
    following = versions.select("customer_id", (F.col("seq") - 1).alias("seq"), F.col("updated_at").alias("valid_to"))
    return versions.join(following, ["customer_id", "seq"], "left").select(
        "customer_id",
        F.col("seq").alias("version"),
        "customer_name",
        "home_city",
        "state",
        "segment",
        F.col("updated_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def customer_city_moves(roster: DataFrame) -> DataFrame:
    """Versions whose home city differs from the version before (NULL differs
    from any city; two NULLs are equal)."""
    versions = roster_versions(roster)
    return versions.where((F.col("seq") > 1) & ~F.col("previous").eqNullSafe(F.col("home_city"))).select(
        "customer_id",
        F.col("seq").alias("version"),
        F.col("previous").alias("from_city"),
        F.col("home_city").alias("to_city"),
        F.col("updated_at").alias("moved_at"),
    )


def customer_order_summary(current: DataFrame) -> DataFrame:
    s = F.col("status_entrega")
    return current.groupBy("id_cliente").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(s == DELIVERED).alias("delivered"),
        F.count_if(s == CANCELLED).alias("cancelled"),
        rounded_sum(F.when(s == DELIVERED, F.col("valor_frete"))).alias("delivered_frete"),
        F.min("data_pedido").alias("first_order_date"),
        F.max("data_pedido").alias("last_order_date"),
    )


def latest_order_date(current: DataFrame):
    """Scalar subquery: the latest non-null order date of current orders."""
    return current.select(F.max("data_pedido")).scalar()


def customer_lifetime_value(current: DataFrame, roster: DataFrame) -> DataFrame:
    """What each customer has brought in: merchandise and freight of its delivered orders,
    with its segment and its days since signing up. Customers in the roster without such
    orders count 0; those of orders only have the segment ``unknown`` and no tenure.

    Tenure ends at the latest date of all current orders. Sums are taken per customer in
    every task before the shuffle, so a wholesale account is no hot spot."""
    delivered_orders = current.where(F.col("status_entrega") == DELIVERED).select(
        F.upper("id_cliente").alias("buyer"), merchandise(parse_items(F.col("itens_pedido"))).alias("goods"),
        F.when(is_finite(F.col("valor_frete")), F.col("valor_frete")).alias("freight"),
    )
    sums = delivered_orders.groupBy("buyer").agg(F.count(F.lit(1)).alias("n"), F.sum("goods").alias("goods"), F.sum("freight").alias("freight"))
    known = customer_roster_current(roster).select("customer_id", "segment", "signup_date")
    goods, freight = F.coalesce("goods", F.lit(0.0)), F.coalesce("freight", F.lit(0.0))
    return known.join(sums, F.col("customer_id") == F.col("buyer"), "full").select(
        F.coalesce("customer_id", "buyer").alias("customer_id"),
        F.when(F.col("customer_id").isNull(), "unknown").otherwise(F.col("segment")).alias("segment"),
        F.datediff(F.lit(latest_order_date(current)), F.col("signup_date")).alias("tenure_days"),
        F.coalesce("n", F.lit(0)).alias("orders"),
        F.round(goods, 2).alias("merchandise"), F.round(freight, 2).alias("frete"), F.round(goods + freight, 2).alias("lifetime_value"),
    )


def inactive_customers(summary: DataFrame, days: int = 180) -> DataFrame:
    """Customers whose last order is more than ``days`` before the latest
    order date of all current orders (the largest last order date)."""
    d = summary.select(F.max("last_order_date")).scalar()
    inactive = F.datediff(F.lit(d), F.col("last_order_date"))
    return (
        summary.where(F.col("last_order_date").isNotNull())
        .select("id_cliente", "last_order_date", inactive.alias("days_inactive"), "orders")
        .where(F.col("days_inactive") > days)
    )


def top_customers_by_freight(summary: DataFrame, k: int = 10) -> DataFrame:
    """Customers ranked by delivered freight, ties at the k-th place kept.

    The k-th largest value comes from a distributed top-k (per-task top-k,
    then a merge); only customers at or above it are ranked.
    """
    rows = summary.where(is_finite(F.col("delivered_frete"))).select("id_cliente", "delivered_frete")
    kth = rows.select("delivered_frete").orderBy(F.desc("delivered_frete")).limit(k).select(
        F.min("delivered_frete")
    ).scalar()
    top = rows.where(F.col("delivered_frete") >= kth)
    w = Window.orderBy(F.desc("delivered_frete"))
    return top.select("id_cliente", "delivered_frete", F.rank().over(w).alias("rank"))


def _score(values: DataFrame, col: str, worse_is_larger: bool, n_customers) -> DataFrame:
    """``value -> score`` with score = 1 + floor(5 c / M), c = customers with a
    strictly worse value. Ranks come from the histogram of distinct values
    with an exact, range-partitioned global rank (no single-task window)."""
    from orderlake.operators.ranking import weight_before

    hist = values.groupBy(col).agg(F.count(F.lit(1)).alias("k"))
    worse = weight_before(hist, col, "k", descending=worse_is_larger)
    return worse.select(col, (F.lit(1) + F.floor(F.col("before") * 5 / F.lit(n_customers))).cast("int").alias("score"))


def customer_rfm_scores(current: DataFrame) -> DataFrame:
    d = latest_order_date(current)
    rows = delivered(current).where(F.col("data_pedido").isNotNull())
    per_customer = rows.groupBy("id_cliente").agg(
        F.datediff(F.lit(d), F.max("data_pedido")).alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        F.round(F.coalesce(F.sum(F.when(is_finite(F.col("valor_frete")), F.col("valor_frete"))), F.lit(0.0)), 2).alias(
            "monetary"
        ),
    )
    # used five times below: materialise it once in the shared folder
    ensure_checkpoint_dir(current.sparkSession)
    per_customer = per_customer.checkpoint()
    m = per_customer.select(F.count(F.lit(1))).scalar()
    r = _score(per_customer, "recency_days", True, m).withColumnRenamed("score", "r_score")
    f = _score(per_customer, "frequency", False, m).withColumnRenamed("score", "f_score")
    mo = _score(per_customer, "monetary", False, m).withColumnRenamed("score", "m_score")
    return (
        per_customer.join(r, "recency_days").join(f, "frequency").join(mo, "monetary")
        .select("id_cliente", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")
    )


def customer_order_gaps(current: DataFrame) -> DataFrame:
    """Days since the customer's previous order (by date, then order id).

    Per customer and day, only the first order (smallest id) looks back to
    the previous order day; later orders of the same day have a gap of 0.
    The window therefore runs over customer-days, not over orders.
    """
    rows = current.where(F.col("data_pedido").isNotNull()).select("id_pedido", "id_cliente", "data_pedido")
    days = rows.groupBy("id_cliente", "data_pedido").agg(F.min("id_pedido").alias("first_id"))
    w = Window.partitionBy("id_cliente").orderBy("data_pedido")
    days = days.select("id_cliente", "data_pedido", "first_id", F.lag("data_pedido").over(w).alias("prev_day"))
    prev = F.when(F.col("id_pedido") == F.col("first_id"), F.col("prev_day")).otherwise(F.col("data_pedido"))
    out = rows.join(days, ["id_cliente", "data_pedido"]).select(
        "id_pedido", "id_cliente", "data_pedido", prev.alias("prev_order_date")
    )
    return out.select("*", F.datediff("data_pedido", "prev_order_date").alias("gap_days"))


def customer_running_freight(current: DataFrame) -> DataFrame:
    """Running delivered freight per customer, ordered by date then order id.

    The running sum is range-partitioned on (customer, date, order), so the
    wholesale customer's orders are summed by many tasks in parallel (see
    :func:`orderlake.operators.ranking.sequence_within_key`).
    """
    from orderlake.operators.ranking import sequence_within_key

    rows = (
        delivered(current)
        .where(F.col("data_pedido").isNotNull() & is_finite(F.col("valor_frete")))
        .select("id_cliente", "id_pedido", "data_pedido", "valor_frete")
    )
    seq = sequence_within_key(rows, "id_cliente", ["data_pedido", "id_pedido"], "id_pedido", running="valor_frete")
    return seq.select("id_cliente", "id_pedido", "data_pedido", "valor_frete", F.col("running_total").alias("running_frete"))


def cohort_retention(current: DataFrame) -> DataFrame:
    """Share of each first-order-month cohort ordering again N months later.

    Orders are first reduced to distinct (customer, month) pairs, so the
    hot customer becomes one row per month before any join.
    """
    months = (
        current.where(F.col("data_pedido").isNotNull())
        .select("id_cliente", F.trunc("data_pedido", "month").alias("m"))
        .dropDuplicates()
    )
    first = months.groupBy("id_cliente").agg(F.min("m").alias("cohort"))
    since = F.months_between("m", "cohort").cast("int")
    per = months.join(first, "id_cliente").groupBy("cohort", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers")
    )
    size = per.where(F.col("months_since") == 0).select("cohort", F.col("customers").alias("cohort_size"))
    return per.join(size, "cohort").select(
        order_month("cohort").alias("cohort_month"),
        "months_since",
        "customers",
        (F.col("customers") / F.col("cohort_size")).alias("retention"),
    )


def _roster_key(current: DataFrame) -> DataFrame:
    return current.select("*", F.upper(F.col("id_cliente")).alias("customer_key"))


def orders_unknown_customer(current: DataFrame, roster: DataFrame) -> DataFrame:
    ids = roster.select(F.col("customer_id").alias("customer_key")).where(F.col("customer_key") != "").dropDuplicates()
    return (
        _roster_key(current)
        .join(ids, "customer_key", "left_anti")
        .select("id_pedido", "id_cliente", "data_pedido", "status_entrega")
    )


def customer_name_mismatch(current: DataFrame, roster_current: DataFrame) -> DataFrame:
    names = roster_current.select(F.col("customer_id").alias("customer_key"), "customer_name")
    rows = _roster_key(current).join(names, "customer_key").select(
        "id_pedido",
        "id_cliente",
        normalize_name(F.col("nome_cliente")).alias("order_name"),
        normalize_name(F.col("customer_name")).alias("roster_name"),
    )
    return rows.where(F.col("order_name") != F.col("roster_name"))


def segment_freight_report(current: DataFrame, roster_current: DataFrame) -> DataFrame:
    segments = roster_current.select(F.col("customer_id").alias("customer_key"), "segment")
    rows = _roster_key(current).where(F.col("status_entrega").isin(DELIVERED, CANCELLED)).join(
        segments, "customer_key", "left"
    )
    per_customer = rows.groupBy(
        F.coalesce(F.col("segment"), F.lit("unknown")).alias("segment"), "status_entrega", "id_cliente"
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("valor_frete").alias("s"), F.count("valor_frete").alias("nn"))
    return per_customer.groupBy("segment", "status_entrega").agg(
        F.sum("n").alias("orders"),
        F.count(F.lit(1)).alias("customers"),
        F.when(F.sum("nn") > 0, F.round(F.sum("s"), 2)).alias("total_frete"),
    )


def top_cities_per_category(current: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` delivery cities with the most delivered freight per category,
    ties kept. The rank window runs over per-(category, city) totals."""
    rows = delivered(current).where((F.col("cidade_entrega") != "") & is_finite(F.col("valor_frete")))
    per = rows.groupBy("categoria", "cidade_entrega").agg(rounded_sum("valor_frete").alias("total_frete"))
    w = Window.partitionBy("categoria").orderBy(F.desc("total_frete"))
    return per.select("*", F.rank().over(w).alias("rank")).where(F.col("rank") <= k)
