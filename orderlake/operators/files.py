"""Export-file level checks: manifest reconciliation, intake volume and
re-sent copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.parse import utc_date
from orderlake.operators.ingest import KEPT


def export_file_reconciliation(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    counts = lines.groupBy("export_file").agg(F.count(F.lit(1)).alias("lines"))
    m = manifest.select("export_file", "channel", "exported_at", "received_at", F.lit(True).alias("listed"))
    j = m.join(counts, "export_file", "full_outer")
    delay = (F.unix_micros("received_at") - F.unix_micros("exported_at")) / 3.6e9
    return j.select(
        "export_file",
        F.coalesce(F.col("listed"), F.lit(False)).alias("in_manifest"),
        F.col("lines").isNotNull().alias("delivered"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        "channel",
        delay.alias("delay_hours"),
    )


def export_volume_by_day(outcomes: DataFrame, manifest: DataFrame) -> DataFrame:
    per_file = outcomes.groupBy("export_file").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("outcome") == KEPT).alias("kept")
    )
    listed = manifest.select("export_file", "channel", utc_date(F.col("exported_at")).alias("export_date"))
    return per_file.join(listed, "export_file").groupBy("export_date", "channel").agg(
        F.count(F.lit(1)).alias("files"), F.sum("lines").alias("lines"), F.sum("kept").alias("kept")
    )


def file_fingerprints(lines: DataFrame) -> DataFrame:
    """``export_file, lines, fp1, fp2``: an order-independent fingerprint of a
    file's (line_no, line) pairs from two independent 32-bit hashes, summed
    as longs (no overflow below two billion lines per file)."""
    h1 = F.xxhash64(F.col("line_no"), F.col("line")).bitwiseAND(F.lit(0xFFFFFFFF))
    h2 = F.hash(F.col("line"), F.col("line_no")).cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF))
    return lines.groupBy("export_file").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(h1).alias("fp1"), F.sum(h2).alias("fp2")
    )


def resent_export_files(lines: DataFrame) -> DataFrame:
    """Pairs of differently named files that are line-for-line copies.

    Files are first grouped by (line count, fingerprint), so only files that
    are almost surely copies become candidate pairs; each candidate pair is
    then verified exactly by joining its lines on line number and comparing
    the text byte for byte.
    """
    fp = file_fingerprints(lines)
    a = fp.select(F.col("export_file").alias("file_a"), "lines", "fp1", "fp2")
    b = fp.select(F.col("export_file").alias("file_b"), "lines", "fp1", "fp2")
    cand = a.join(b, ["lines", "fp1", "fp2"]).where(F.col("file_a") < F.col("file_b")).select("file_a", "file_b", "lines")
    la = lines.select(F.col("export_file").alias("file_a"), "line_no", F.col("line").alias("text_a"))
    lb = lines.select(F.col("export_file").alias("file_b"), "line_no", F.col("line").alias("text_b"))
    matched = (
        cand.join(la, "file_a")
        .join(lb, ["file_b", "line_no"])
        .where(F.col("text_a") == F.col("text_b"))
        .groupBy("file_a", "file_b", "lines")
        .agg(F.count(F.lit(1)).alias("same"))
    )
    return matched.where(F.col("same") == F.col("lines")).select("file_a", "file_b", "lines")


def sender_quality_report(outcomes: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per sales channel and sending system: files, lines, the share of
    lines kept, and rejected lines by reason. Files missing from the
    manifest are reported under channel and sender ``unknown``.

    Outcomes are first counted per file (one small row per file and
    reason), then joined to the manifest, so the join never sees lines.
    """
    per_file = outcomes.groupBy("export_file").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.count_if(F.col("outcome") == o).alias(o) for o in ("kept", "blank", "header", "short", "bad_date", "bad_amount")],
    )
    senders = manifest.select("export_file", "channel", "sender")
    joined = per_file.join(senders, "export_file", "left")
    unknown = F.lit("unknown")
    return (
        joined.groupBy(F.coalesce("channel", unknown).alias("channel"), F.coalesce("sender", unknown).alias("sender"))
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("lines").alias("lines"),
            F.sum("kept").alias("kept"),
            *[F.sum(o).alias(o) for o in ("blank", "header", "short", "bad_date", "bad_amount")],
        )
        .select("channel", "sender", "files", "lines", "kept", (F.col("kept") / F.col("lines")).alias("kept_share"),
                "blank", "header", "short", "bad_date", "bad_amount")
    )
