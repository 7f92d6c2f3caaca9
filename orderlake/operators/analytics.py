"""Aggregations over clean orders.

Every report here is one or two hash aggregations with map-side partial
aggregation, so hot keys (one category, status or customer holding a large
share of rows) are reduced inside each task before the shuffle. Windows are
only used over already aggregated, small-per-key tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.parse import is_finite
from orderlake.functions.text import fold_text
from orderlake.operators.ingest import ORDER_FIELDS
from orderlake.operators.reports import CANCELLED, DELIVERED, IN_TRANSIT, KNOWN_STATUSES, rounded_sum


def delivered(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("status_entrega") == DELIVERED)


def with_finite_freight(orders: DataFrame) -> DataFrame:
    return orders.where(is_finite(F.col("valor_frete")))


def order_month(date_col: str | Column = "data_pedido") -> Column:
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.date_format(c, "yyyy-MM")


def freight_by_city(clean: DataFrame) -> DataFrame:
    return clean.groupBy("status_entrega", "cidade_entrega").agg(
        F.count(F.lit(1)).alias("orders"), rounded_sum("valor_frete").alias("total_frete")
    )


def freight_daily(clean: DataFrame) -> DataFrame:
    return (
        clean.where(F.col("data_pedido").isNotNull())
        .groupBy("data_pedido", "status_entrega")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            rounded_sum("valor_frete").alias("total_frete"),
            F.avg("valor_frete").alias("avg_frete"),
        )
    )


def freight_monthly_rollup(clean: DataFrame) -> DataFrame:
    """Delivered freight at category-month, month, year and overall level in
    one ROLLUP aggregation."""
    rows = delivered(clean).where(F.col("data_pedido").isNotNull()).select(
        F.year("data_pedido").alias("order_year"),
        F.month("data_pedido").alias("order_month"),
        "categoria",
        "valor_frete",
    )
    agg = rows.rollup("order_year", "order_month", "categoria").agg(
        F.count(F.lit(1)).alias("orders"),
        rounded_sum("valor_frete").alias("total_frete"),
        F.grouping_id().alias("gid"),
    )
    level = (
        F.when(F.col("gid") == 0, "category")
        .when(F.col("gid") == 1, "month")
        .when(F.col("gid") == 3, "year")
        .otherwise("all")
    )
    return agg.select(level.alias("level"), "order_year", "order_month", "categoria", "orders", "total_frete")


def freight_cube_status_category(clean: DataFrame) -> DataFrame:
    agg = clean.cube("status_entrega", "categoria").agg(
        F.count(F.lit(1)).alias("orders"),
        rounded_sum("valor_frete").alias("total_frete"),
        F.grouping("status_entrega").alias("gs"),
        F.grouping("categoria").alias("gc"),
    )
    return agg.select(
        "status_entrega",
        "categoria",
        (F.col("gs") == 1).alias("all_statuses"),
        (F.col("gc") == 1).alias("all_categories"),
        "orders",
        "total_frete",
    )


def freight_stats_by_category(clean: DataFrame) -> DataFrame:
    return clean.groupBy("status_entrega", "categoria").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("valor_frete").alias("priced"),
        F.min("valor_frete").alias("min_frete"),
        F.max("valor_frete").alias("max_frete"),
        F.avg("valor_frete").alias("mean_frete"),
        F.stddev_samp("valor_frete").alias("stddev_frete"),
    )


def freight_percentiles_by_category(clean: DataFrame) -> DataFrame:
    """Exact, linearly interpolated median and 90th percentile. ``percentile``
    keeps a value->count map per group and merges partial maps, so a hot
    category costs memory in its number of distinct amounts, not rows."""
    rows = with_finite_freight(delivered(clean))
    return rows.groupBy("categoria").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile("valor_frete", 0.5).alias("median_frete"),
        F.percentile("valor_frete", 0.9).alias("p90_frete"),
    )


def freight_histogram(clean: DataFrame, width: float = 5.0) -> DataFrame:
    rows = with_finite_freight(clean)
    v = F.col("valor_frete")
    # floor gives a bigint, which very large amounts would overflow
    bucket = F.when(F.abs(v) < 1e15, F.floor(v / width) * width).otherwise(v - F.pmod(v, F.lit(width)))
    return rows.groupBy("status_entrega", bucket.alias("bucket_start")).agg(F.count(F.lit(1)).alias("orders"))


def status_pivot_by_category(clean: DataFrame) -> DataFrame:
    """Counts per status side by side, as conditional counts in one
    aggregation (no pivot pass to discover the values)."""
    s = F.col("status_entrega")
    return clean.groupBy("categoria").agg(
        F.count_if(s == DELIVERED).alias("entregue"),
        F.count_if(s == CANCELLED).alias("cancelado"),
        F.count_if(s == IN_TRANSIT).alias("em_transito"),
        F.count_if(~s.isin(*KNOWN_STATUSES)).alias("other"),
        F.count(F.lit(1)).alias("total"),
    )


def status_value_counts(clean: DataFrame) -> DataFrame:
    per_id = clean.groupBy("status_entrega", "id_pedido").agg(F.count(F.lit(1)).alias("n"))
    return per_id.groupBy("status_entrega").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("orders")
    ).select("status_entrega", "rows", "orders", F.col("status_entrega").isin(*KNOWN_STATUSES).alias("known"))


def column_profile(clean: DataFrame) -> DataFrame:
    """Nulls, empty strings and distinct values of the nine order columns.

    The columns are unpivoted to ``(column_name, value)`` and counted per
    distinct value, then per column: two aggregations in total, instead of
    one distinct-count expansion per column. Values are compared as text;
    doubles print identically exactly when equal (all NaN print as NaN).
    """
    # adding 0.0 makes -0.0 the 0.0 that it equals
    text = {"valor_frete": "CAST(valor_frete + 0.0D AS STRING)"}
    pairs = ", ".join(f"'{c}', {text.get(c, f'CAST({c} AS STRING)')}" for c in ORDER_FIELDS)
    long = clean.select(F.expr(f"stack({len(ORDER_FIELDS)}, {pairs}) AS (column_name, value)"))
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    v = F.col("value")
    return per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(v.isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.coalesce(F.sum(F.when(v == "", F.col("n"))), F.lit(0)).cast("bigint").alias("empties"),
        F.count(v).alias("distinct_values"),
    )


def category_spelling_variants(clean: DataFrame) -> DataFrame:
    """Folded category labels (no accents, lower case, single spaces) that
    several distinct labels share. Report only; no grouping changes."""
    per_label = clean.groupBy("categoria").agg(F.count(F.lit(1)).alias("n"))
    folded = per_label.select(fold_text(F.col("categoria")).alias("folded"), "categoria", "n")
    return (
        folded.groupBy("folded")
        .agg(F.array_sort(F.collect_list("categoria")).alias("variants"), F.sum("n").alias("orders"))
        .where(F.size("variants") >= 2)
    )


def dedupe_exact_lines(clean: DataFrame) -> DataFrame:
    """One row per distinct nine-field combination with its number of copies
    (NULL equals NULL and NaN equals NaN, as in Spark grouping)."""
    return clean.groupBy(*ORDER_FIELDS).agg(F.count(F.lit(1)).alias("copies"))


def near_duplicate_orders(clean: DataFrame) -> DataFrame:
    """Same customer, date, items, category and freight under two or more
    order ids. Distinct ids are found first (partial aggregation collapses
    copies), so only the distinct ids of a group are ever gathered."""
    key = ["id_cliente", "data_pedido", "itens_pedido", "categoria", "valor_frete"]
    per_id = (
        clean.where(F.col("data_pedido").isNotNull())
        .groupBy(*key, "id_pedido")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_id.groupBy(*key)
        .agg(F.array_sort(F.collect_list("id_pedido")).alias("order_ids"), F.sum("n").alias("rows"))
        .where(F.size("order_ids") >= 2)
    )


def freight_zscore_outliers(clean: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Delivered rows more than ``threshold`` population standard deviations
    from their category mean. The per-category statistics are one row per
    category; adaptive execution broadcasts them once measured."""
    rows = with_finite_freight(delivered(clean))
    stats = rows.groupBy("categoria").agg(
        F.avg("valor_frete").alias("mu"), F.stddev_pop("valor_frete").alias("sigma")
    )
    z = (F.col("valor_frete") - F.col("mu")) / F.col("sigma")
    return (
        rows.join(stats, "categoria")
        .where(F.col("sigma") > 0)
        .select("export_file", "line_no", "categoria", "valor_frete", z.alias("z"))
        .where(F.abs(F.col("z")) > threshold)
    )


def channel_freight_report(clean: DataFrame, manifest: DataFrame) -> DataFrame:
    channels = manifest.select("export_file", "channel")
    rows = clean.where(F.col("status_entrega").isin(CANCELLED, DELIVERED)).join(channels, "export_file", "left")
    return rows.groupBy(F.coalesce(F.col("channel"), F.lit("unknown")).alias("channel"), "status_entrega", "categoria").agg(
        F.count(F.lit(1)).alias("orders"), rounded_sum("valor_frete").alias("total_frete")
    )


def freight_month_over_year(clean: DataFrame) -> DataFrame:
    rows = with_finite_freight(delivered(clean)).where(F.col("data_pedido").isNotNull())
    monthly = rows.groupBy("categoria", F.trunc("data_pedido", "month").alias("m")).agg(
        rounded_sum("valor_frete").alias("total_frete")
    )
    prev = monthly.select(
        "categoria", F.add_months("m", 12).alias("m"), F.col("total_frete").alias("prev_year_frete")
    )
    out = monthly.join(prev, ["categoria", "m"], "left")
    growth = F.when(
        F.col("prev_year_frete").isNotNull() & (F.col("prev_year_frete") != 0),
        F.col("total_frete") / F.col("prev_year_frete") - 1,
    )
    return out.select("categoria", order_month("m").alias("order_month"), "total_frete", "prev_year_frete", growth.alias("growth"))


def freight_moving_average_7d(clean: DataFrame) -> DataFrame:
    """Trailing seven-day average of daily delivered freight per category;
    the window runs over the daily table (one row per category-day)."""
    rows = with_finite_freight(delivered(clean)).where(F.col("data_pedido").isNotNull())
    daily = rows.groupBy("categoria", F.col("data_pedido").alias("order_date")).agg(
        F.sum("valor_frete").alias("daily_frete")
    )
    day_no = F.unix_date(F.col("order_date"))
    w = Window.partitionBy("categoria").orderBy(day_no).rangeBetween(-6, 0)
    return daily.select("categoria", "order_date", "daily_frete", (F.sum("daily_frete").over(w) / 7.0).alias("avg_7d"))


def approx_distinct_customers_by_category(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per category; duplicates
    cannot inflate it and sketches merge across tasks."""
    return clean.groupBy("categoria").agg(
        F.approx_count_distinct("id_cliente", rsd).cast("bigint").alias("customers_estimate")
    )


def approx_freight_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quantile sketches per status (rank error 1/accuracy)."""
    rows = with_finite_freight(clean)
    q = F.percentile_approx("valor_frete", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("status_entrega").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "status_entrega", "n", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"), F.col("q")[2].alias("q99")
    )


def approx_top_customers(clean: DataFrame, share: float = 0.01) -> DataFrame:
    """Customers holding at least ``share`` of clean rows.

    Per-customer counts are exact (partial aggregation makes the hot
    customer one row per task); the total is summed from those counts in a
    scalar subquery, which reuses the same aggregation.
    """
    counts = clean.groupBy("id_cliente").agg(F.count(F.lit(1)).alias("rows_estimate"))
    total = counts.select(F.sum("rows_estimate")).scalar()
    return counts.where(F.col("rows_estimate") >= F.lit(share) * total)
