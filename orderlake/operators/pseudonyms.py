"""Customer tokens: the same customer has the same token, which tells nothing else."""

from __future__ import annotations

import hmac
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.ingest import CLEAN_COLUMNS

BLOCK = 64  # bytes that SHA-256 works on at once


def keyed_hash(text: Column, key: bytes) -> Column:
    """HMAC-SHA256 of a text's UTF-8 bytes as lowercase hex, from built-in functions."""
    key = (sha256(key).digest() if len(key) > BLOCK else key).ljust(BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)


def pseudonymised_orders(clean: DataFrame, secret: str) -> DataFrame:
    """Clean orders without the customer's name, and with customer_token in place of
    id_cliente (null where that is empty).

    Tokens can't be computed or undone without ``secret``. Query plans and event logs
    hold a key made from it, not the secret itself; whoever can read them could still
    test guesses, so keep them from the readers of the result."""
    key = hmac.digest(secret.encode(), b"customer_token", "sha256")
    token = F.when(F.col("id_cliente") != "", keyed_hash(F.col("id_cliente"), key)).alias("customer_token")
    return clean.select(*[token if c == "id_cliente" else c for c in CLEAN_COLUMNS if c != "nome_cliente"])
