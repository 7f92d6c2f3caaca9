"""Repair of rejected export lines whose date or freight is only spelled differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.csvline import field, raw_fields
from orderlake.functions.parse import parse_amount, parse_order_date
from orderlake.functions.text import WHITESPACE, clean_text
from orderlake.operators.ingest import CLEAN_COLUMNS, ORDER_FIELDS, TEXT_FIELDS, classify_lines

#: What senders write for an unknown freight
NO_AMOUNT = ("n/a", "-", "null", "?")
TIME_OF_DAY = rf"[{WHITESPACE}]+(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


def repair_date(text: Column) -> Column:
    """Date of a cleaned text that is a valid order date, one with a time of day after
    it, or day/month/year; null if it is none of them."""
    day_first = F.when(
        text.rlike("^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$") & ~text.endswith("/0000"), F.try_to_date(text, "d/M/yyyy")
    )
    return F.coalesce(parse_order_date(text), parse_order_date(F.regexp_replace(text, TIME_OF_DAY, "")), day_first)


def repair_amount(text: Column) -> Column:
    """Amount of a cleaned text with or without a currency sign and a decimal comma;
    null if it doesn't convert."""
    bare = F.regexp_replace(text, rf"^r\$[{WHITESPACE}]*", "")
    one_comma = ~bare.contains(".") & bare.rlike("^[^,]*,[^,]*$")
    return F.coalesce(parse_amount(text), parse_amount(F.when(one_comma, F.translate(bare, ",", ".")).otherwise(bare)))


def repaired_lines(lines: DataFrame) -> DataFrame:
    """The lines that cleaning rejects for their date or freight: their text and
    outcome, whether they are repaired, and the clean columns, which hold if so."""
    rejected = classify_lines(lines).where(F.col("outcome").isin("bad_date", "bad_amount")).select("export_file", "line_no", "line", "outcome")
    split = rejected.select("*", F.inline(F.array(F.struct(raw_fields(F.col("line")).alias("f")))))
    cleaned = {name: clean_text(F.coalesce(field(F.col("f"), i), F.lit(""))) for i, name in enumerate(ORDER_FIELDS)}
    typed = split.select(
        "export_file", "line_no", "line", "outcome", *[cleaned[c].alias(c) for c in TEXT_FIELDS],
        cleaned["data_pedido"].alias("date_text"), cleaned["valor_frete"].alias("amount_text"),
    ).withColumns({"data_pedido": repair_date(F.col("date_text")), "valor_frete": repair_amount(F.col("amount_text"))})
    dated = (F.col("date_text") == "") | F.col("data_pedido").isNotNull()
    priced = F.col("amount_text").isin("", *NO_AMOUNT) | F.col("valor_frete").isNotNull()
    return typed.select(*CLEAN_COLUMNS, "line", "outcome", (dated & priced).alias("repaired"))


def recover_rejected_orders(lines: DataFrame, replay_path: str, quarantine_path: str) -> DataFrame:
    """Write the repaired rows to ``replay_path``, with the columns of clean orders, and
    the lines beyond repair with their text and outcome to ``quarantine_path``. A rerun
    replaces both. Returns the repaired rows as read back."""
    rows = repaired_lines(lines)
    rows.where(~F.col("repaired")).select("export_file", "line_no", "line", "outcome").write.mode("overwrite").parquet(quarantine_path)
    rows.where("repaired").select(*CLEAN_COLUMNS).write.mode("overwrite").parquet(replay_path)
    return lines.sparkSession.read.parquet(replay_path).select(*CLEAN_COLUMNS)
