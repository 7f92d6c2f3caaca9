"""From raw export lines to typed clean orders, and the fate of every line.

A line goes through these checks, first match wins:

``blank``       empty after stripping whitespace
``header``      first field (stripped, leading byte-order mark removed,
                upper-cased) is ``ID_PEDIDO``
``short``       fewer than nine CSV fields
``bad_date``    a non-empty ``data_pedido`` that is not a real yyyy-M-d date
``bad_amount``  a non-empty ``valor_frete`` that is not a number
``kept``        everything else

All nine fields of a kept line are stripped and lower-cased; an empty date
or amount becomes NULL. Extra fields are ignored. Everything is one narrow
stage of JVM expressions: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.csvline import field as csv_field
from orderlake.functions.csvline import raw_fields
from orderlake.functions.parse import parse_amount, parse_order_date
from orderlake.functions.text import BOM, clean_text, strip_ws

ORDER_FIELDS = (
    "id_pedido",
    "data_pedido",
    "id_cliente",
    "nome_cliente",
    "itens_pedido",
    "categoria",
    "status_entrega",
    "cidade_entrega",
    "valor_frete",
)
TEXT_FIELDS = tuple(f for f in ORDER_FIELDS if f not in ("data_pedido", "valor_frete"))
CLEAN_COLUMNS = ("export_file", "line_no") + ORDER_FIELDS
OUTCOMES = ("blank", "header", "short", "bad_date", "bad_amount", "kept")

KEPT = "kept"


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every input line with its ``outcome`` and its nine cleaned fields
    (meaningful only where ``outcome = 'kept'``).

    Two single-row ``inline`` generators act as evaluation barriers: they
    keep the optimizer from copying the CSV split and the date/amount parses
    into the filters pushed down on ``outcome``, so each runs once per line.
    Only the outcome and the two typed values pass the second barrier; the
    seven text fields are stripped and lower-cased after it, so a query that
    does not use a field never normalises it.
    """
    line = F.coalesce(F.col("line"), F.lit(""))
    fields = lines.select("export_file", "line_no", line.alias("text"), raw_fields(line).alias("parts"))
    split = fields.select(
        "export_file",
        "line_no",
        F.inline(F.array(F.struct(F.col("text").alias("line"), F.col("parts").alias("f")))),
    )
    f = F.col("f")

    def field(i: int):
        return clean_text(F.coalesce(csv_field(f, i), F.lit("")))

    first = F.regexp_replace(strip_ws(F.coalesce(csv_field(f, 0), F.lit(""))), "^" + BOM, "")
    checks = split.select(
        "export_file",
        "line_no",
        "line",
        "f",
        (strip_ws(F.col("line")) == "").alias("is_blank"),
        (F.upper(first) == "ID_PEDIDO").alias("is_header"),
        (F.size(f) < 9).alias("is_short"),
        field(1).alias("date_text"),
        field(8).alias("amount_text"),
    )
    typed = checks.select(
        "*",
        F.when(F.col("date_text") != "", parse_order_date(F.col("date_text"))).alias("data_pedido"),
        F.when(F.col("amount_text") != "", parse_amount(F.col("amount_text"))).alias("valor_frete"),
    )
    outcome = (
        F.when(F.col("is_blank"), "blank")
        .when(F.col("is_header"), "header")
        .when(F.col("is_short"), "short")
        .when((F.col("date_text") != "") & F.col("data_pedido").isNull(), "bad_date")
        .when((F.col("amount_text") != "") & F.col("valor_frete").isNull(), "bad_amount")
        .otherwise(KEPT)
    )
    barrier = typed.select(
        "export_file",
        "line_no",
        "line",
        "f",
        F.inline(
            F.array(
                F.struct(
                    outcome.alias("outcome"),
                    F.col("data_pedido").alias("data_pedido"),
                    F.col("valor_frete").alias("valor_frete"),
                )
            )
        ),
    )
    text = {name: field(i).alias(name) for i, name in enumerate(ORDER_FIELDS) if name in TEXT_FIELDS}
    return barrier.select(
        "export_file",
        "line_no",
        "line",
        "outcome",
        *[text[c] if c in text else F.col(c) for c in ORDER_FIELDS],
    )


def line_outcomes(lines: DataFrame) -> DataFrame:
    """``export_file, line_no, outcome`` for every input line."""
    return classify_lines(lines).select("export_file", "line_no", "outcome")


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """The rejected lines with their text and reason: ``export_file, line_no,
    line, outcome``."""
    return (
        classify_lines(lines)
        .where(F.col("outcome") != KEPT)
        .select("export_file", "line_no", "line", "outcome")
    )


def clean_orders(lines: DataFrame) -> DataFrame:
    """Typed, normalised order rows: one per kept line, keyed by
    ``(export_file, line_no)``. Repeated lines all stay."""
    return classify_lines(lines).where(F.col("outcome") == KEPT).select(*CLEAN_COLUMNS)


def outcome_counts_by_file(lines: DataFrame) -> DataFrame:
    """Lines per ``(export_file, outcome)``; partial aggregation keeps the
    shuffle to one row per file and outcome per task."""
    return (
        line_outcomes(lines)
        .groupBy("export_file", "outcome")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
