"""Values that are easy to get wrong. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlake.functions.text import fold_text
from orderlake.operators import analytics, ingest, tables
from orderlake.plans import freight_report_job

LINE = "{},2025-03-01,CLI1,Ana,A:1:1,Livros,{},Natal,{}"


def lines(spark, rows):
    return spark.createDataFrame([("a.csv", i + 1, LINE.format(*r)) for i, r in enumerate(rows)], "export_file string, line_no bigint, line string")


def test_accents_of_all_alphabets_fold(spark):
    row = spark.range(1).select(fold_text(F.lit("آ क़ É ß")).alias("t")).head()
    assert row.t == "ا क e ß"


def test_amounts_beyond_integers_and_negative_zero(spark):
    clean = ingest.clean_orders(lines(spark, [(1, "ENTREGUE", "1e30"), (2, "ENTREGUE", "0.0"), (3, "ENTREGUE", "-0.0"), (4, "ENTREGUE", "12.5")]))
    buckets = {r.bucket_start: r.orders for r in analytics.freight_histogram(clean).collect()}
    assert buckets.pop(max(buckets)) == 1 and buckets == {0.0: 2, 10.0: 1}
    assert {r.column_name: r.distinct_values for r in analytics.column_profile(clean).collect()}["valor_frete"] == 3


def test_failed_strict_report_leaves_the_last_one(spark, scratch_dir):
    good, bad, out = (f"{scratch_dir}/{x}" for x in ("good", "bad", "out"))
    lines(spark, [(1, "ENTREGUE", "5.0")]).write.parquet(good)
    lines(spark, [(1, "ENTREGUE", "")]).write.parquet(bad)
    freight_report_job.run(spark, good, out, strict=True)
    before = sorted(r.value for r in spark.read.text(out).collect())
    with pytest.raises(Exception, match="empty valor_frete"):
        freight_report_job.run(spark, bad, out, strict=True)
    assert before and sorted(r.value for r in spark.read.text(out).collect()) == before


def test_backfill_of_a_file_listed_after_it_was_published(spark, scratch_dir):
    schema = "export_file string, channel string, sender string, exported_at timestamp, received_at timestamp"
    rows, path = lines(spark, [(1, "ENTREGUE", "5.0"), (2, "ENTREGUE", "6.0")]), f"{scratch_dir}/table"
    tables.write_clean_order_table(rows, spark.createDataFrame([], schema), path)
    day = dt.datetime(2025, 3, 5, 12)
    listed = spark.createDataFrame([("a.csv", "app", "s", day, day)], schema)
    for run in range(2):
        got = tables.reprocess_export_window(spark, rows, listed, path, day, day + dt.timedelta(1), f"{scratch_dir}/stage{run}")
        assert sorted(r.id_pedido for r in got.collect()) == ["1", "2"]
