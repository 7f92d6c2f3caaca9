"""Freight drivers, customer value, categories, erasure, the nightly load and withdrawn
files on small inputs. All export lines and customers below are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlake.operators import categories, erasure, freight_drivers, ingest, nightly, sampling, versions
from orderlake.plans import upkeep
from orderlake.sources import snapshots, tables
from tests.compare import diff_frames, spark_result
from tests.test_sales_jobs import export, listed


def test_change_counts_a_missing_month_as_zero(spark):
    lines = export(
        spark, ("a", {"date": "2024-12-31", "freight": "5"}), ("a", {"date": "2025-01-01", "freight": "7"}), ("a", {"date": "2025-01-09", "freight": "nan"}),
        ("a", {"date": "2025-03-01", "freight": ""}), ("b", {"date": "2025-01-02", "freight": "1"}), ("a", {"date": ""}), ("a", {"status": "EM_TRANSITO"}),
    )
    found = freight_drivers.freight_by_channel_month(ingest.clean_orders(lines), listed(spark, a="2025-04-01"))
    assert sorted(tuple(r) for r in found.collect()) == [
        ("app", "2024-12", "entregue", 1, 5.0, 1, 5.0), ("app", "2025-01", "entregue", 2, 7.0, 1, 2.0),
        ("app", "2025-03", "entregue", 1, 0.0, 1, 0.0), ("unknown", "2025-01", "entregue", 1, 1.0, 1, 1.0),
    ]


def test_each_row_of_the_report_has_one_cause(spark):
    lines = export(
        spark, ("a", {"id": 1}), ("b", {"id": 1}), ("b", {"id": 1}),  # two copies
        ("b", {"id": 2}),  # order 1 again
        ("a", {"id": 3, "freight": "4"}), ("b", {"id": 3, "freight": "5"}),  # corrected
        ("a", {"id": 4, "freight": "6"}), ("b", {"id": 4, "freight": "6", "status": "EM_TRANSITO"}),  # no last version counts
        ("b", {"id": 5, "freight": "inf"}),
    )
    found = freight_drivers.freight_overcount_causes(ingest.clean_orders(lines), listed(spark, a="2025-04-01", b="2025-04-02"))
    assert {r.cause: (r.rows, r.total_frete) for r in found.collect()} == {
        "once": (3, float("inf")), "double": (1, 10.0), "copy": (2, 20.0), "outdated": (2, 10.0),
    }


def test_shipments_start_at_the_earliest_date_left(spark):
    days = [(1, 5.0), (3, 7.0), (4, 1.0), (6, 2.0), (6, 2.5), (7, 9.0), (20, 3.0)]
    rows = [("entregue", "c", "natal", dt.date(2025, 3, d), f) for d, f in days]
    rows += [("entregue", "", "natal", dt.date(2025, 3, 1), 1.0)] * 2 + [("cancelado", "c", "natal", dt.date(2025, 3, 20), 1.0), ("entregue", "c", "natal", None, 1.0), ("entregue", "c", "natal", dt.date(2025, 3, 20), -1.0)]
    current = spark.createDataFrame(rows, "status_entrega string, id_cliente string, cidade_entrega string, data_pedido date, valor_frete double")
    found = freight_drivers.combined_shipment_savings(current).orderBy("ship_start").collect()
    assert [(r.ship_start.day, r.orders, r.total_frete, r.saved_frete) for r in found] == [(1, 2, 12.0, 5.0), (4, 3, 5.5, 3.0)]
    assert freight_drivers.combined_shipment_savings(current.limit(0)).count() == 0


def test_categories_come_from_the_label_or_most_items(spark):
    catalog = spark.createDataFrame([("L1", "Livros"), ("M1", "Móveis"), ("M2", "moveis"), ("T1", "TV")], "product_id string, category string")
    orders = [
        ("1", "  MOVEIS ", "l1:1:1"), ("2", "", "l1:1:1;m1:1:1;M2:1:1;l1:x:1"), ("3", "?", "t1:1:9;l1:1:1"), ("4", "?", "zz:1:1"), ("5", "", ""),
    ]
    found = categories.resolve_order_categories(spark.createDataFrame(orders, "id_pedido string, categoria string, itens_pedido string"), catalog)
    assert {r.id_pedido: (r.category, r.source) for r in found.collect()} == {
        "1": ("Móveis", "label"), "2": ("Móveis", "items"), "3": ("Livros", "items"), "4": (None, "none"), "5": (None, "none"),
    }


def test_sample_takes_a_fixed_share_of_each_stratum(spark):
    rows = spark.range(1000).select(F.col("id").cast("string").alias("id_pedido"), F.when(F.col("id") < 950, "a").otherwise("b").alias("status_entrega"))
    drawn = [r.status_entrega for r in sampling.stratified_sample(rows, fraction=0.1, fractions={"b": 0.5}).collect()]
    assert (drawn.count("a"), drawn.count("b")) == (95, 25)


# ---- erasure


@pytest.mark.parametrize(
    "line,expected",
    [
        ('1,2025-03-05," cli9 ","Silva, Ana",a:1:1,"x ""y""",ENTREGUE,Natal,10,cli9,Ana', '1,2025-03-05,,,a:1:1,"x ""y""",ENTREGUE,Natal,10'),
        ("1,2025-03-05,CLI9", "1,2025-03-05,"), ("1,,CLI9,Ana,a", "1,,,,a"), ('1,,CLI9,"Ana,a,b,c,d,e', "1,,,"),
        ("1,2025-03-05,CLI8,Ana,a:1:1,x,ENTREGUE,Natal,10,cli9\r", None), ("", None), (None, None),
    ],
)
def test_erased_lines_keep_what_is_not_the_customer(spark, line, expected):
    lines = spark.createDataFrame([("a", 1, line)], "export_file string, line_no long, line string")
    row = erasure.erase_customers(lines, spark.createDataFrame([("cli9",)], "id_cliente string")).first()
    assert (row.line, row.erased) == ((line, False) if expected is None else (expected, True))


def test_erasure_changes_only_the_customer(spark, tables_dir, scratch_dir):
    new = upkeep.erase_expired_customers(spark, tables_dir, 365, f"{scratch_dir}/erased")
    old = tables.export_lines(spark, tables_dir)
    assert new.where("erased").count() and new.count() == old.count()
    assert not diff_frames(spark_result(ingest.line_outcomes(new)), spark_result(ingest.line_outcomes(old)))
    gone = new.where("erased").select("export_file", "line_no", F.lit("").alias("none"))
    expected = ingest.clean_orders(old).join(gone, ["export_file", "line_no"], "left")
    expected = expected.withColumns({c: F.coalesce("none", c) for c in ("id_cliente", "nome_cliente")}).drop("none")
    assert not diff_frames(spark_result(ingest.clean_orders(new)), spark_result(expected))
    again = f"{scratch_dir}/again"
    new.drop("erased").write.parquet(f"{again}/order_export_lines.parquet")
    snapshots.read_snapshot(spark, f"{scratch_dir}/erased", "roster").write.parquet(f"{again}/customer_roster.parquet")
    tables.export_files(spark, tables_dir).write.parquet(f"{again}/export_files.parquet")
    assert upkeep.erase_expired_customers(spark, again, 365, f"{scratch_dir}/twice").where("erased").count() == 0


# ---- tables that are published together


def test_withdrawn_files_leave_no_trace_and_can_come_back(spark, scratch_dir, monkeypatch):
    lines = export(
        spark, ("old", {"id": 1, "status": "EM_TRANSITO"}), ("bad", {"id": 1}), ("bad", {"id": 2}), ("new", {"id": 2, "status": "CANCELADO"}),
        ("bad", {"id": 3}), ("old", {"id": 4}),
    )
    manifest, clean, path = listed(spark, old="2025-03-06", bad="2025-03-07", new="2025-03-08"), ingest.clean_orders(lines), f"{scratch_dir}/current"
    bad = manifest.where("export_file = 'bad'")
    versions.merge_delivery(spark, path, clean, manifest)
    before = spark_result(versions.stored_current_orders(spark, path))

    def stops(*_):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(versions, "make_current", stops)
        with pytest.raises(InterruptedError):
            versions.withdraw_files(spark, path, clean, manifest, bad)
    assert not diff_frames(spark_result(versions.stored_current_orders(spark, path)), before)
    for _ in range(2):
        changes = {tuple(r) for r in versions.withdraw_files(spark, path, clean, manifest, bad).collect()}
        assert changes == {("1", "restored", "entregue", "em_transito"), ("2", "kept", "cancelado", "cancelado"), ("3", "removed", "entregue", None)}
        sound = versions.latest_order_state(clean.where("export_file <> 'bad'"), manifest)
        assert not diff_frames(spark_result(versions.stored_current_orders(spark, path)), spark_result(sound))
    assert snapshots.snapshot_folder(spark, path)[0] == 2
    versions.merge_delivery(spark, path, clean.where("export_file = 'bad'"), manifest)
    assert not diff_frames(spark_result(versions.stored_current_orders(spark, path)), before)
