"""Restated freight, repaired lines, tokens, merges and backfills on small inputs.

All export lines, customers and secrets below are made up for the tests."""

import datetime as dt
import hmac
from hashlib import sha256

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from orderlake.operators import ingest, pseudonyms, recommendations, recovery, restatement, versions
from orderlake.operators import tables as tables_op
from orderlake.sources import snapshots
from orderlake.sources.sinks import format_report_lines
from tests.compare import diff_frames, spark_result

MANIFEST = "export_file string, channel string, exported_at timestamp"
LINE = "{id},{date},{client},Ana,{items},{category},{status},Natal,{freight}"


def export(spark, *rows):
    """Lines of export files: (file, fields other than the usual ones)."""
    usual = {"id": 1, "date": "2025-03-05", "client": "CLI1", "items": "A:1:1", "category": "Livros", "status": "ENTREGUE", "freight": "10"}
    lines = [(file, i + 1, LINE.format(**usual | fields)) for i, (file, fields) in enumerate(rows)]
    return spark.createDataFrame(lines, "export_file string, line_no bigint, line string")


def listed(spark, **files):
    return spark.createDataFrame([(f, "app", dt.datetime.fromisoformat(day)) for f, day in files.items()], MANIFEST)


# ---- dates and report lines


@pytest.mark.parametrize(
    "text,day", [("2024-01- 5", dt.date(2024, 1, 5)), ("2024-1-05", dt.date(2024, 1, 5)), ("2024-01- 15", None), ("2024-01- 0", None), ("2024- 1-05", None), ("2024-01-  5", None)]
)
def test_one_space_may_pad_the_day(spark, text, day):
    found = ingest.clean_orders(export(spark, ("a", {"date": text}))).collect()
    assert [r.data_pedido for r in found] == ([day] if day else [])


def test_report_lines_quote_only_what_needs_it(spark):
    totals = [("cama, mesa", 1234567.891), ('tv 42"', 0.5), ("", 3.0), ("livros", None), ("a b", -0.004)]
    found = format_report_lines(spark.createDataFrame(totals, "categoria string, total_frete double")).collect()
    assert [r.value for r in found] == ['"cama, mesa",1234567.89', '"tv 42""",0.50', ",3.00", "livros,", "a b,-0.00"]


# ---- restated freight


def test_freight_known_at_the_close_of_a_month(spark):
    lines = export(
        spark,
        ("mar", {"id": 1}), ("apr", {"id": 1, "status": "CANCELADO"}),  # cancelled after the close
        ("apr", {"id": 2, "freight": "7"}),  # exported late
        ("mar", {"id": 3, "freight": "1"}), ("mar2", {"id": 3, "freight": "2"}),  # corrected before the close
        ("mar", {"id": 4, "date": "2025-02-27", "freight": "4"}),  # February had closed
        ("unlisted", {"id": 5, "freight": "nan"}), ("mar", {"id": 6, "date": "", "freight": "9"}),
        ("mar", {"id": 7, "freight": "3"}), ("apr", {"id": 7, "date": "2025-04-01", "freight": "3"}),  # moved to April
    )
    manifest = listed(spark, mar="2025-03-10", mar2="2025-03-31 23:59:59", apr="2025-04-01")
    found = restatement.freight_restatement(ingest.clean_orders(lines), manifest)
    got = {(r.order_month, r.status_entrega): tuple(r)[3:] for r in found.collect()}
    assert got == {
        ("2025-02", "entregue"): (0, 0.0, 1, 4.0, 4.0),
        ("2025-03", "entregue"): (4, 15.0, 3, 9.0, -6.0),
        ("2025-03", "cancelado"): (0, 0.0, 1, 10.0, 10.0),
        ("2025-04", "entregue"): (1, 3.0, 1, 3.0, 0.0),
    }


# ---- repair


@pytest.mark.parametrize(
    "date,freight,expected",
    [
        ("5/3/2025", "10", (dt.date(2025, 3, 5), 10.0)), ("05/13/2025", "10", None), ("31/02/2025", "10", None),
        ("05/03/25", "10", None), ("2025-3-5 23:59:59", "10", (dt.date(2025, 3, 5), 10.0)), ("2025-03-05 24:00:00", "1", None),
        ("2025-02-30 10:00:00", "1", None), ("2025-03-05T10:00:00", "1", None), ("01/01/0000", "1", None),
        ("", "R$ 12.5", (None, 12.5)), ("", "R$12", (None, 12.0)), ("", '"12,50"', (None, 12.5)), ("", '"R$ 12,50"', (None, 12.5)),
        ("", '"1.234,50"', None), ("", '"1,2,3"', None), ("", "R$", None), ("", "abc", None), ("", '","', None),
        ("", "N/A", (None, None)), ("", "-", (None, None)), ("", "null", (None, None)), ("", "?", (None, None)),
        ("5/3/2025", '"7,5"', (dt.date(2025, 3, 5), 7.5)), ("5/3/2025", "x", None),
    ],
)
def test_repair_of_known_spellings(spark, date, freight, expected):
    row = recovery.repaired_lines(export(spark, ("a", {"date": date, "freight": freight}))).first()
    assert row.outcome in ("bad_date", "bad_amount")
    assert ((row.data_pedido, row.valor_frete) if row.repaired else None) == expected


def test_repaired_and_other_rejected_lines_are_told_apart(spark, tables_dir, scratch_dir):
    lines = spark.read.parquet(f"{tables_dir}/order_export_lines.parquet")
    for _ in range(2):
        got = recovery.recover_rejected_orders(lines, f"{scratch_dir}/replay", f"{scratch_dir}/rest")
    rest = spark.read.parquet(f"{scratch_dir}/rest")
    rejected = ingest.line_outcomes(lines).where(F.col("outcome").isin("bad_date", "bad_amount"))
    assert got.columns == list(ingest.CLEAN_COLUMNS) and got.count() and rest.count()
    assert got.count() + rest.count() == rejected.count()
    assert got.join(ingest.clean_orders(lines), ["export_file", "line_no"], "left_semi").count() == 0


# ---- tokens


@pytest.mark.parametrize("key", [b"short", b"k" * 64, b"longer than a block " * 9])
def test_keyed_hash_is_hmac(spark, key):
    texts = ["cli1", "ção", ""]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(pseudonyms.keyed_hash(F.col("t"), key).alias("h")).collect()
    assert [r.h for r in found] == [hmac.new(key, t.encode(), sha256).hexdigest() for t in texts]


def test_tokens_count_customers_without_naming_them(spark):
    clean = ingest.clean_orders(export(spark, ("a", {"client": "CLI1"}), ("a", {"client": " cli1"}), ("a", {"client": "CLI2"}), ("a", {"client": ""})))
    one, again, other = (
        [r.customer_token for r in pseudonyms.pseudonymised_orders(rows, secret).orderBy("line_no").collect()]
        for rows, secret in ((clean, "made up"), (clean.where("line_no <> 2"), "made up"), (clean, "another"))
    )
    assert one[0] == one[1] and len(set(one)) == 3 and one[3] is None
    assert again == [one[0], *one[2:]] and not set(one[:3]) & set(other)
    found = pseudonyms.pseudonymised_orders(clean, "made up")
    assert found.columns == [{"id_cliente": "customer_token"}.get(c, c) for c in ingest.CLEAN_COLUMNS if c != "nome_cliente"]


# ---- recommendations


def test_products_of_similar_customers_are_recommended(spark):
    orders = [("a", "P1:1:1;p2:1:1"), ("b", "P1:1:1;P2:1:1;P3:1:1"), ("b", "P3:1:1"), ("c", "P1:1:1;nope:1:1"), ("", "P4:1:1"), ("d", "P1:x:1")]
    current = spark.createDataFrame(orders, "id_cliente string, itens_pedido string")
    catalog = spark.createDataFrame([("P3",), ("P1",), ("P2",), ("P4",)], "product_id string")
    got = [tuple(r) for r in recommendations.product_recommendations(current, catalog).orderBy("id_cliente", "rank").collect()]
    p1_p2, p1_p3, p2_p3 = 2 / 6**0.5, 1 / 3**0.5, 1 / 2**0.5
    assert got == [("a", 1, "P3", round(p1_p3 + p2_p3, 9)), ("c", 1, "P2", round(p1_p2, 9)), ("c", 2, "P3", round(p1_p3, 9))]
    assert recommendations.product_recommendations(current.limit(0), catalog).count() == 0


# ---- merges and backfills that are stopped or repeated


class Stopped(Exception):
    pass


def test_merge_survives_a_stop_and_changes_nothing_when_repeated(spark, scratch_dir, monkeypatch):
    lines = export(
        spark, ("old", {"id": 1, "status": "EM_TRANSITO"}), ("new", {"id": 2}), ("old", {"id": 3}),
        ("late", {"id": 1}), ("late", {"id": 2, "status": "EM_TRANSITO"}), ("late", {"id": 4}),
    )
    manifest, clean, path = listed(spark, old="2025-03-06", late="2025-03-07", new="2025-03-08"), ingest.clean_orders(lines), f"{scratch_dir}/current"
    delivery = clean.where("export_file = 'late'")
    versions.merge_delivery(spark, path, clean.where("export_file <> 'late'"), manifest)
    before = spark_result(versions.stored_current_orders(spark, path))

    def stops(spark, path, **parts):  # after its first part is written
        name, rows = next(iter(parts.items()))
        rows.write.parquet(f"{path}/half-written/{name}")
        raise Stopped

    with monkeypatch.context() as patched:
        patched.setattr(versions, "publish_snapshot", stops)
        with pytest.raises(Stopped):
            versions.merge_delivery(spark, path, delivery, manifest)
    assert not diff_frames(spark_result(versions.stored_current_orders(spark, path)), before)
    for _ in range(2):
        changes = {tuple(r) for r in versions.merge_delivery(spark, path, delivery, manifest).collect()}
        assert changes == {
            ("1", "replaced", "em_transito", "entregue"), ("2", "kept", "entregue", "entregue"), ("4", "inserted", None, "entregue"),
        }
        assert not diff_frames(spark_result(versions.stored_current_orders(spark, path)), spark_result(versions.latest_order_state(clean, manifest)))
    assert snapshots.snapshot_folder(spark, path)[0] == 2


def test_backfill_stopped_while_replacing_loses_no_row(spark, scratch_dir, monkeypatch):
    lines = export(spark, *((f, {"id": 10 * i + k}) for i, f in enumerate(["a", "b", "c"]) for k in range(4)))
    manifest, path = listed(spark, a="2025-03-06 08:00", b="2025-03-06 09:00", c="2025-03-07"), f"{scratch_dir}/clean"
    tables_op.write_clean_order_table(lines, manifest, path)
    before = spark_result(spark.read.parquet(path))
    window = dt.datetime(2025, 3, 6, 9), dt.datetime(2025, 3, 6, 10)

    def stops(rows, path, partition_by):  # with one row in place of a whole day
        rows.limit(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)
        raise Stopped

    with monkeypatch.context() as patched:
        patched.setattr(tables_op, "write_parquet_table", stops)
        with pytest.raises(Stopped):
            tables_op.reprocess_export_window(spark, lines, manifest, path, *window, f"{scratch_dir}/first")
    assert len(spark_result(spark.read.parquet(path))) < len(before)
    for staging in ("second", "second"):  # a folder may be used again
        got = tables_op.reprocess_export_window(spark, lines, manifest, path, *window, f"{scratch_dir}/{staging}")
        assert sorted(r.export_file for r in got.collect()) == ["b"] * 4
        assert not diff_frames(spark_result(spark.read.parquet(path)), before)


def test_backfill_opens_only_the_days_it_needs(spark, scratch_dir):
    rows = export(spark, *((f, {"id": i}) for i, f in enumerate(["a", "b", "c", "moved", "unlisted"])))
    lines = rows.unionByName(rows.where("export_file = 'unlisted'").withColumn("export_file", F.lit(None).cast("string")))
    days = {"a": "2025-03-06 08:00", "b": "2025-03-06 09:00", "c": "2025-03-07 09:00"}
    path, manifest = f"{scratch_dir}/clean", listed(spark, **days)
    tables_op.write_clean_order_table(lines, manifest, path)
    manifest = listed(spark, **days, moved="2025-03-07 10:00")  # without a date until now
    before = spark_result(spark.read.parquet(path).drop("export_date"))

    def touched(*window):
        files = tables_op.export_dates(manifest).where(F.col("export_file").isin(*window))
        return {tuple(r) for r in tables_op.touched_dates(spark.read.parquet(path), files).collect()}

    assert touched("b") == {(dt.date(2025, 3, 6), True)}
    assert touched("a", "b") == {(dt.date(2025, 3, 6), False)}
    assert touched("c", "moved") == {(dt.date(2025, 3, 7), False), (None, True)}
    for name, day, files in (("b", 6, ["b"]), ("whole", 7, ["c", "moved"]), ("again", 7, ["c", "moved"])):
        window = dt.datetime(2025, 3, day, 9), dt.datetime(2025, 3, day + 1)
        got = tables_op.reprocess_export_window(spark, lines, manifest, path, *window, f"{scratch_dir}/{name}")
        assert sorted(r.export_file for r in got.collect()) == files
        plan = got._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan
        assert not diff_frames(spark_result(spark.read.parquet(path).drop("export_date")), before)
    twice = manifest.unionByName(manifest.where("export_file = 'b'"))  # a file listed twice has its rows twice
    window = dt.datetime(2025, 3, 6, 9), dt.datetime(2025, 3, 7)
    got = tables_op.reprocess_export_window(spark, lines, twice, path, *window, f"{scratch_dir}/twice")
    assert [r.export_file for r in got.collect()] == ["b", "b"]


def test_backfill_of_emptied_files_reads_no_stored_row_in_full(spark, scratch_dir, monkeypatch):
    lines = export(spark, ("a", {"id": 1}), ("b", {"id": 2}), ("gone", {"id": 3}), ("alone", {"id": 4}))
    manifest = listed(spark, a="2025-03-06", b="2025-03-07 08:00", gone="2025-03-07 09:00", alone="2025-03-08")
    path, write, scans = f"{scratch_dir}/clean", DataFrameWriter.parquet, []
    tables_op.write_clean_order_table(lines, manifest, path)
    left = lines.where("export_file in ('a', 'b')")  # the other two files have no clean rows any more

    def noted(writer, to, *args, **kwargs):
        if to.endswith("/rows"):
            scans.append(writer._df._jdf.queryExecution().executedPlan().toString().count("FileScan parquet"))
        write(writer, to, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    for run in range(2):
        window = dt.datetime(2025, 3, 7), dt.datetime(2025, 3, 9)
        got = tables_op.reprocess_export_window(spark, left, manifest, path, *window, f"{scratch_dir}/{run}")
        assert [r.export_file for r in got.collect()] == ["b"]
        assert sorted(r.export_file for r in spark.read.parquet(path).collect()) == ["a", "b"]
    assert scans == [0, 0]
