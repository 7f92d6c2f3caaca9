"""Typed conversions of cleaned order fields: order date and freight amount."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A calendar date written year-month-day: four-digit year, one- or
# two-digit month and day; one space may pad a one-digit day.
DATE_RE = r"^[0-9]{4}-[0-9]{1,2}-(?:[0-9]{1,2}| [1-9])$"

# Underscores allowed between two digits, and a sign in front of nan, both
# of which Spark's cast does not accept; they are removed before casting.
NUM_NOISE_RE = r"(?<=[0-9])_(?=[0-9])|^[+-](?=nan$)"
# A decimal or exponent number with an optional sign, inf, infinity or nan.
NUM_RE = r"^[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:e[+-]?[0-9]+)?|inf|infinity|nan)$"


def parse_order_date(text: Column) -> Column:
    """Date of a cleaned, non-empty ``data_pedido``; NULL when it does not
    convert (bad shape, impossible calendar date or year 0000)."""
    return F.when(
        text.rlike(DATE_RE) & ~text.startswith("0000"),
        F.try_to_date(F.translate(text, " ", ""), "yyyy-M-d"),
    )


def parse_amount(text: Column) -> Column:
    """Double of a cleaned, non-empty ``valor_frete``; NULL when it does not
    convert."""
    bare = F.regexp_replace(text, NUM_NOISE_RE, "")
    return F.when(bare.rlike(NUM_RE), bare.try_cast("double"))


def is_finite(col: Column) -> Column:
    """True for a non-null, non-NaN, non-infinite double."""
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
