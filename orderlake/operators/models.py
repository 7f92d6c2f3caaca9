"""Models on Spark ML: cancellation risk, freight prediction, customer
segments, and a daily forecast.

Training and scoring are distributed (Spark ML estimators over assembled
feature vectors). Features come from the order itself, its items matched
to the catalog, and the customer's current roster row; never from the
order's export history.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions import items as it
from orderlake.functions.parse import is_finite
from orderlake.operators.items import catalog_keyed
from orderlake.operators.reports import CANCELLED, DELIVERED
from orderlake.session import ensure_checkpoint_dir


def is_test_order(id_col: Column) -> Column:
    """Held-out orders: order ids (digits) divisible by 5, i.e. ending in 0 or 5."""
    return id_col.rlike("[05]$")


def digits_only(id_col: Column) -> Column:
    return id_col.rlike("^[0-9]+$")


def order_features(current: DataFrame, catalog: DataFrame, roster_current: DataFrame) -> DataFrame:
    """Per current order: item counts and value, catalog weight, calendar
    and customer attributes."""
    items = current.select(
        "id_pedido", F.inline(it.valid_items(it.parse_items(F.col("itens_pedido"))))
    ).withColumn("product_key", F.upper(F.col("product_id")))
    weights = catalog_keyed(catalog).select("product_key", "weight_kg", "list_price")
    per_order = items.join(weights, "product_key", "left").groupBy("id_pedido").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.sum("quantity").alias("units"),
        F.sum(F.col("unit_price") * F.col("quantity")).alias("merch"),
        F.sum(F.coalesce(F.col("weight_kg"), F.lit(0.0)) * F.col("quantity")).alias("kg"),
        F.count_if(F.col("weight_kg").isNull()).alias("unweighed"),
    )
    roster = roster_current.select(
        F.col("customer_id").alias("customer_key"), "segment", F.col("signup_date").alias("signup")
    )
    rows = (
        current.withColumn("customer_key", F.upper(F.col("id_cliente")))
        .join(per_order, "id_pedido", "left")
        .join(roster, "customer_key", "left")
    )
    return rows.select(
        "*",
        F.coalesce(F.col("segment"), F.lit("unknown")).alias("seg"),
        F.coalesce(F.log1p("merch"), F.lit(0.0)).alias("log_merch"),
        F.coalesce(F.log1p("kg"), F.lit(0.0)).alias("log_kg"),
        F.coalesce(F.col("n_items"), F.lit(0)).cast("double").alias("n_items_d"),
        F.coalesce(F.col("units"), F.lit(0)).cast("double").alias("units_d"),
        F.coalesce(F.col("unweighed"), F.lit(0)).cast("double").alias("unweighed_d"),
        F.coalesce(F.month("data_pedido"), F.lit(0)).cast("double").alias("month_d"),
        F.coalesce(F.dayofweek("data_pedido"), F.lit(0)).cast("double").alias("dow_d"),
        F.coalesce(F.datediff("data_pedido", "signup"), F.lit(0)).cast("double").alias("tenure_d"),
    )


def with_category_keys(df: DataFrame, names: list[str]) -> DataFrame:
    """Categorical columns as indexer keys: ML attribute names cannot be
    empty, so an empty value gets a visible placeholder."""
    return df.select("*", *[F.when(F.col(c) == "", "(empty)").otherwise(F.col(c)).alias(c + "_key") for c in names])


NUMERIC = ["log_merch", "log_kg", "n_items_d", "units_d", "unweighed_d", "month_d", "dow_d", "tenure_d"]


def _category_stages(extra_categorical: list[str]):
    """Index and one-hot encode the ``<name>_key`` columns of ``categoria``
    and ``extra_categorical`` (see :func:`with_category_keys`)."""
    stages, vecs = [], []
    for c in ["categoria"] + extra_categorical:
        stages.append(StringIndexer(inputCol=c + "_key", outputCol=c + "_idx", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=c + "_idx", outputCol=c + "_vec", handleInvalid="keep"))
        vecs.append(c + "_vec")
    return stages, vecs


def saved_features(df: DataFrame, *columns: str) -> DataFrame:
    """The named columns, written once to the shared folder. Fitting and scoring read
    their input several times and would otherwise parse the export lines each time."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.select(*columns).checkpoint()


def target_rate(train: DataFrame, key: str, label: str, name: str, prior_weight: float = 1.0) -> DataFrame:
    """Smoothed mean of ``label`` per ``key`` over the training rows (target
    encoding); a key seen rarely leans towards the overall rate."""
    overall = train.select(F.avg(label)).scalar()
    return train.groupBy(key).agg(
        ((F.sum(label) + F.lit(prior_weight * overall)) / (F.count(F.lit(1)) + F.lit(prior_weight))).alias(name)
    ).select(key, name), overall


def cancellation_model(current: DataFrame, catalog: DataFrame, roster_current: DataFrame) -> DataFrame:
    """Logistic regression of 'cancelled rather than delivered'; returns the
    held-out orders with their label and predicted probability.

    The category's training cancel rate enters as a feature; the other
    features are strongly regularised, so they only move the score where
    the training data supports it.
    """
    feats = order_features(current, catalog, roster_current).where(
        F.col("status_entrega").isin(DELIVERED, CANCELLED) & digits_only(F.col("id_pedido"))
    )
    labelled = feats.withColumn("label", (F.col("status_entrega") == CANCELLED).cast("double"))
    data = saved_features(with_category_keys(labelled, ["seg"]), "id_pedido", "categoria", "seg_key", "label", *NUMERIC)
    train = data.where(~is_test_order(F.col("id_pedido")))
    test = data.where(is_test_order(F.col("id_pedido")))
    rates, overall = target_rate(train, "categoria", "label", "cat_rate")

    def encode(df: DataFrame) -> DataFrame:
        return df.join(rates, "categoria", "left").withColumn("cat_rate", F.coalesce("cat_rate", F.lit(overall)))

    stages, vecs = _category_stages(["seg"])
    stages = stages[2:]
    vecs = vecs[1:]
    assembler = VectorAssembler(inputCols=["cat_rate"] + vecs + NUMERIC, outputCol="raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=False, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=1.0, maxIter=50)
    model = Pipeline(stages=stages + [assembler, scaler, lr]).fit(encode(train))
    scored = model.transform(encode(test))
    return scored.select(
        "id_pedido",
        (F.col("label") == 1.0).alias("cancelled"),
        vector_to_array(F.col("probability"))[1].alias("p_cancel"),
    )


def freight_model(current: DataFrame, catalog: DataFrame, roster_current: DataFrame) -> DataFrame:
    """Linear regression of freight on category, items, weight, calendar and
    customer; returns held-out orders with actual and predicted freight."""
    feats = order_features(current, catalog, roster_current).where(
        digits_only(F.col("id_pedido"))
        & is_finite(F.col("valor_frete"))
        & (F.col("valor_frete") >= 0)
        & (F.col("valor_frete") <= 1000)
    )
    feats = saved_features(with_category_keys(feats, ["categoria", "seg"]), "id_pedido", "valor_frete", "categoria_key", "seg_key", *NUMERIC)
    stages, vecs = _category_stages(["seg"])
    assembler = VectorAssembler(inputCols=vecs + NUMERIC, outputCol="features", handleInvalid="keep")
    lr = LinearRegression(featuresCol="features", labelCol="valor_frete", regParam=0.1, elasticNetParam=0.0)
    train = feats.where(~is_test_order(F.col("id_pedido")))
    test = feats.where(is_test_order(F.col("id_pedido")))
    model = Pipeline(stages=stages + [assembler, lr]).fit(train)
    return model.transform(test).select("id_pedido", "valor_frete", F.col("prediction").alias("predicted"))


def customer_segments_kmeans(current: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means on standardised log recency, frequency and delivered freight
    per customer; ``segment`` is the cluster index."""
    d = current.select(F.max("data_pedido")).scalar()
    rows = current.where(F.col("data_pedido").isNotNull())
    per = rows.groupBy("id_cliente").agg(
        F.datediff(F.lit(d), F.max("data_pedido")).alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        F.round(
            F.coalesce(
                F.sum(F.when((F.col("status_entrega") == DELIVERED) & is_finite(F.col("valor_frete")), F.col("valor_frete"))),
                F.lit(0.0),
            ),
            2,
        ).alias("monetary"),
    )
    logs = per.select(
        "*",
        F.log1p(F.col("recency_days").cast("double")).alias("r"),
        F.log1p(F.col("frequency").cast("double")).alias("f"),
        F.log1p(F.greatest(F.col("monetary"), F.lit(0.0))).alias("m"),
    )
    feats = saved_features(logs, *logs.columns)
    assembler = VectorAssembler(inputCols=["r", "f", "m"], outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    km = KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed)
    model = Pipeline(stages=[assembler, scaler, km]).fit(feats)
    return model.transform(feats).select("id_cliente", "recency_days", "frequency", "monetary", "segment")


def daily_order_forecast(current: DataFrame, horizon: int = 14, weeks: int = 4) -> DataFrame:
    """Seasonal-naive forecast: for each category and each of the next
    ``horizon`` days, the mean delivered orders and freight of the same
    weekday over the last ``weeks`` weeks (days without orders count 0)."""
    d = current.select(F.max("data_pedido")).scalar()
    days = weeks * 7
    rows = current.where(
        (F.col("status_entrega") == DELIVERED)
        & F.col("data_pedido").isNotNull()
        & (F.col("data_pedido") > F.date_sub(F.lit(d), days))
    )
    daily = rows.groupBy("categoria", F.col("data_pedido").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.when(is_finite(F.col("valor_frete")), F.col("valor_frete"))).alias("frete"),
    )
    cats = current.where(F.col("status_entrega") == DELIVERED).select("categoria").distinct()
    grid = cats.select(
        "categoria", F.explode(F.sequence(F.date_sub(F.lit(d), days - 1), F.lit(d))).alias("day")
    )
    filled = grid.join(daily, ["categoria", "day"], "left").select(
        "categoria",
        F.dayofweek("day").alias("dow"),
        F.coalesce(F.col("orders"), F.lit(0)).alias("orders"),
        F.coalesce(F.col("frete"), F.lit(0.0)).alias("frete"),
    )
    profile = filled.groupBy("categoria", "dow").agg(
        F.avg("orders").alias("orders_forecast"), F.avg("frete").alias("frete_forecast")
    )
    future = cats.select(
        "categoria", F.explode(F.sequence(F.date_add(F.lit(d), 1), F.date_add(F.lit(d), horizon))).alias("forecast_date")
    )
    return future.join(profile, (future.categoria == profile.categoria) & (F.dayofweek(future.forecast_date) == profile.dow)).select(
        future.categoria, "forecast_date", "orders_forecast", F.round("frete_forecast", 2).alias("frete_forecast")
    )
