"""The cleaning pipeline as separate, composable steps.

``clean_orders`` in :mod:`orderlake.operators.ingest` runs all of these
fused into one pass (and is what the jobs use); the steps here expose each
rule on its own, for pipelines that need only some of them, and chained in
the order below they give exactly the same rows:

    drop_blank_lines -> drop_short_rows -> parse_order_lines -> drop_header_rows
    -> normalize_column_names -> normalize_strings -> parse_order_date
    -> parse_freight_amount -> drop_invalid_rows
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from orderlake.functions.csvline import csv_fields
from orderlake.functions.parse import parse_amount
from orderlake.functions.parse import parse_order_date as to_order_date
from orderlake.functions.text import BOM, clean_text, strip_ws
from orderlake.operators.ingest import CLEAN_COLUMNS

# Header names of the export files, in field order.
EXPORT_HEADER = (
    "ID_Pedido",
    "Data_Pedido",
    "ID_Cliente",
    "Nome_Cliente",
    "Itens_Pedido",
    "Categoria",
    "Status_Entrega",
    "Cidade_Entrega",
    "Valor_Frete",
)


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not empty after stripping whitespace."""
    return lines.where(strip_ws(F.coalesce(F.col("line"), F.lit(""))) != "")


def drop_short_rows(lines: DataFrame) -> DataFrame:
    """Lines with at least nine CSV fields (extra fields are allowed)."""
    return lines.where(F.size(csv_fields(F.coalesce(F.col("line"), F.lit("")))) >= 9)


def parse_order_lines(lines: DataFrame, names: tuple[str, ...] = EXPORT_HEADER) -> DataFrame:
    """Nine stripped string fields by position, named ``names``; missing
    fields are empty strings, extra fields are ignored."""
    split = lines.select(
        "export_file", "line_no", F.inline(F.array(F.struct(csv_fields(F.coalesce(F.col("line"), F.lit(""))).alias("f"))))
    )
    return split.select(
        "export_file",
        "line_no",
        *[strip_ws(F.coalesce(F.get(F.col("f"), i), F.lit(""))).alias(n) for i, n in enumerate(names)],
    )


def drop_header_rows(parsed: DataFrame) -> DataFrame:
    """Rows whose first field is not the ``ID_PEDIDO`` header (a leading
    byte-order mark and case are ignored)."""
    first = parsed.columns[2]
    return parsed.where(F.upper(F.regexp_replace(F.col(first), "^" + BOM, "")) != "ID_PEDIDO")


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Lower-case every column name."""
    return df.toDF(*[c.lower() for c in df.columns])


def normalize_strings(df: DataFrame) -> DataFrame:
    """Strip and lower-case every string column; other types pass through."""
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in ("export_file",)]
    return df.withColumns({c: clean_text(F.col(c)) for c in strings})


def parse_order_date(df: DataFrame) -> DataFrame:
    """Add ``data_pedido_date``: the date of a non-empty ``data_pedido``,
    NULL when empty or not a real yyyy-M-d date."""
    d = F.col("data_pedido")
    return df.withColumn("data_pedido_date", F.when(d != "", to_order_date(d)))


def parse_freight_amount(df: DataFrame) -> DataFrame:
    """Add ``valor_frete_amount``: the number in a non-empty ``valor_frete``,
    NULL when empty or not a number."""
    v = F.col("valor_frete")
    return df.withColumn("valor_frete_amount", F.when(v != "", parse_amount(v)))


def drop_invalid_rows(df: DataFrame) -> DataFrame:
    """Drop rows whose non-empty date or freight did not convert, then put
    the typed values in place of the text ones."""
    ok_date = (F.col("data_pedido") == "") | F.col("data_pedido_date").isNotNull()
    ok_amount = (F.col("valor_frete") == "") | F.col("valor_frete_amount").isNotNull()
    typed = df.where(ok_date & ok_amount).withColumns(
        {"data_pedido": F.col("data_pedido_date"), "valor_frete": F.col("valor_frete_amount")}
    )
    return typed.select(*CLEAN_COLUMNS)


def clean_orders_stepwise(lines: DataFrame) -> DataFrame:
    """All steps chained; the same rows as the fused ``clean_orders``."""
    return (
        lines.transform(drop_blank_lines)
        .transform(drop_short_rows)
        .transform(parse_order_lines)
        .transform(drop_header_rows)
        .transform(normalize_column_names)
        .transform(normalize_strings)
        .transform(parse_order_date)
        .transform(parse_freight_amount)
        .transform(drop_invalid_rows)
    )

