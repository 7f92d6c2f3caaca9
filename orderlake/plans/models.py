"""Model jobs: cancellation risk, freight prediction, segments, forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import customers, models
from orderlake.plans.common import current
from orderlake.sources import tables


def cancellation_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that an order ends cancelled, scored on held-out orders."""
    return models.cancellation_model(
        current(spark, tables_dir, "data_pedido", "id_cliente", "itens_pedido", "categoria", "status_entrega"),
        tables.product_catalog(spark, tables_dir),
        customers.customer_roster_current(tables.customer_roster(spark, tables_dir)),
    )


def freight_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted freight of held-out orders."""
    return models.freight_model(
        current(spark, tables_dir, "data_pedido", "id_cliente", "itens_pedido", "categoria", "valor_frete"),
        tables.product_catalog(spark, tables_dir),
        customers.customer_roster_current(tables.customer_roster(spark, tables_dir)),
    )


def customer_segments_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Behavioural customer segments from recency, frequency and spend."""
    return models.customer_segments_kmeans(current(spark, tables_dir, "data_pedido", "id_cliente", "status_entrega", "valor_frete"))


def daily_order_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered orders and freight per category for the next 14 days."""
    return models.daily_order_forecast(current(spark, tables_dir, "data_pedido", "categoria", "status_entrega", "valor_frete"))
