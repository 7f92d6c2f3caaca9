"""Stream jobs over made-up export files, stopped half way and restarted
from their checkpoints, end equal to the batch jobs over the same lines.

All export lines below are made up for the test.
"""

import datetime as dt
import os
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from orderlake.operators import ingest, versions
from orderlake.streaming import incremental, late_data, latest_state
from tests.compare import diff_frames, spark_result

HEADER = "ID_Pedido,Data_Pedido,ID_Cliente,Nome_Cliente,Itens_Pedido,Categoria,Status_Entrega,Cidade_Entrega,Valor_Frete"
FILES = {
    "a.csv": [
        HEADER,
        "1,2025-03-01,CLI1,Ana,A:1:1,Livros,EM_TRANSITO,Natal,10.0",
        "2,2025-03-02,CLI2,Bia,A:1:1,Livros,ENTREGUE,Natal,5.5",
        "",
        "3,2025-03-03,CLI3,Caio,A:1:1,Casa,CANCELADO,Natal,",
    ],
    "b.csv": [
        HEADER,
        "1,2025-03-01,CLI1,Ana,A:1:1,Livros,ENTREGUE,Natal,10.0",
        "4,2025-01-10,CLI4,Dan,A:1:1,Casa,ENTREGUE,Recife,7.25",
        "5,2024-13-01,CLI4,Dan,A:1:1,Casa,ENTREGUE,Recife,1",
    ],
    "c.csv": [
        "2,2025-03-02,CLI2,Bia,A:1:1,Livros,ENTREGUE,Natal,5.5",
        "6,2025-05-20,CLI6,Eva,A:1:1,Casa,ENTREGUE,Recife,3.0",
        "7,2025-04-01,CLI6,Eva,A:1:1,Casa,entregue,Recife,n/a",
    ],
    "d.csv": [
        HEADER,
        "8,2025-04-10,CLI7,Gil,A:1:1,Livros,ENTREGUE,Natal,2.0",
        "9,2025-05-25,CLI7,Gil,A:1:1,Livros,ENTREGUE,Natal,4.0",
        "1,2025-03-01,CLI1,Ana,A:1:1,Livros,CANCELADO,Natal,10.0",
    ],
}
EXPORTED = {
    "a.csv": dt.datetime(2025, 3, 5),
    "b.csv": dt.datetime(2025, 3, 6),
    "c.csv": dt.datetime(2025, 6, 1),
}


def all_lines(spark):
    rows = [(f, i + 1, line) for f, lines in FILES.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "export_file string, line_no bigint, line string")


def manifest(spark):
    return spark.createDataFrame(
        [(f, "app", "s", t, t) for f, t in EXPORTED.items()],
        "export_file string, channel string, sender string, exported_at timestamp, received_at timestamp",
    )


def land(landing, names, start):
    os.makedirs(landing, exist_ok=True)
    for i, name in enumerate(names):
        lines = FILES[name]
        table = pa.table(
            {
                "export_file": pa.array([name] * len(lines), pa.string()),
                "line_no": pa.array(range(1, len(lines) + 1), pa.int64()),
                "line": pa.array(lines, pa.string()),
            }
        )
        path = os.path.join(landing, f"{start + i:04d}.parquet")
        pq.write_table(table, path)
        # files of the second run are a year older than those of the first
        os.utime(path, (1_700_000_000 - (start > 0) * 365 * 86_400 + start + i,) * 2)


def two_runs(start_query, landing, order):
    land(landing, order[:2], 0)
    start_query().awaitTermination()
    land(landing, order[2:], 2)
    start_query().awaitTermination()


def test_incremental_clean_orders(spark, scratch_dir):
    landing = scratch_dir + "/landing"
    two_runs(
        lambda: incremental.start_incremental_clean(
            spark, landing, scratch_dir + "/clean", scratch_dir + "/quar", scratch_dir + "/ckpt", max_files_per_trigger=1
        ),
        landing,
        ["c.csv", "a.csv", "d.csv", "b.csv"],
    )
    got = spark_result(incremental.read_clean_table(spark, scratch_dir + "/clean"))
    exp = spark_result(ingest.clean_orders(all_lines(spark)))
    assert not diff_frames(got, exp)
    quarantine = spark.read.parquet(scratch_dir + "/quar")
    assert sorted(r.outcome for r in quarantine.collect()) == sorted(
        r.outcome for r in ingest.line_outcomes(all_lines(spark)).where(F.col("outcome") != "kept").collect()
    )


@pytest.mark.parametrize("order", [["d.csv", "c.csv", "b.csv", "a.csv"], ["a.csv", "b.csv", "c.csv", "d.csv"]])
def test_stream_latest_state(spark, scratch_dir, order):
    landing = scratch_dir + "/landing"
    m = manifest(spark)
    two_runs(
        lambda: latest_state.start_latest_state(
            spark, landing, m, scratch_dir + "/cur", scratch_dir + "/ckpt",
            max_files_per_trigger=1,
        ),
        landing,
        order,
    )
    got = spark_result(latest_state.read_current_orders(spark, scratch_dir + "/cur"))
    exp = spark_result(versions.latest_order_state(ingest.clean_orders(all_lines(spark)), m))
    assert not diff_frames(got, exp)
    by_id = {r.id_pedido: (r.status_entrega, r.versions) for r in latest_state.read_current_orders(spark, scratch_dir + "/cur").collect()}
    assert by_id["1"] == ("entregue", 3) and by_id["2"] == ("entregue", 2) and len(by_id) == 7
    latest_state.compact_current_orders(spark, scratch_dir + "/cur", scratch_dir + "/new")
    assert not diff_frames(spark_result(latest_state.read_current_orders(spark, scratch_dir + "/new")), exp)


@pytest.mark.parametrize("order", [["d.csv", "c.csv", "b.csv", "a.csv"], ["a.csv", "b.csv", "c.csv", "d.csv"]])
def test_merge_of_deliveries_keeps_the_newest_version(spark, scratch_dir, order):
    m, table = manifest(spark), None
    for i, name in enumerate(order):
        delivery = ingest.clean_orders(all_lines(spark).where(F.col("export_file") == name))
        versions.merge_order_versions(table, delivery, m).write.parquet(f"{scratch_dir}/{i}")
        table = spark.read.parquet(f"{scratch_dir}/{i}")
    got = {r.id_pedido: (r.status_entrega, r.versions, r.export_file) for r in table.collect()}
    # d.csv is not in the manifest, so it counts as the earliest file
    assert got == {
        "1": ("entregue", 3, "b.csv"), "2": ("entregue", 2, "c.csv"), "3": ("cancelado", 1, "a.csv"),
        "4": ("entregue", 1, "b.csv"), "6": ("entregue", 1, "c.csv"), "8": ("entregue", 1, "d.csv"), "9": ("entregue", 1, "d.csv"),
    }


def brute_late(spark, delay=30):
    clean = {(r.export_file, r.line_no): r for r in ingest.clean_orders(all_lines(spark)).collect()}
    order = sorted(EXPORTED, key=lambda f: (EXPORTED[f], f)) + sorted(f for f in FILES if f not in EXPORTED)
    latest, sums, late = None, {}, []
    for f in order:
        rows = [r for (ef, _), r in sorted(clean.items()) if ef == f]
        wm = latest - dt.timedelta(days=delay) if latest else None
        for r in rows:
            if r.status_entrega == "entregue" and r.data_pedido and r.valor_frete is not None:
                if wm and r.data_pedido < wm:
                    late.append((r.export_file, r.line_no))
                else:
                    k = (r.data_pedido, r.categoria)
                    n, s = sums.get(k, (0, 0.0))
                    sums[k] = (n + 1, s + r.valor_frete)
        dates = [r.data_pedido for r in rows if r.data_pedido]
        if dates:
            latest = max([latest] + dates) if latest else max(dates)
    return {k: (n, round(s, 2)) for k, (n, s) in sums.items()}, sorted(late)


@pytest.mark.parametrize("files_per_batch", [1, 2, 4])
def test_stream_late_data(spark, scratch_dir, files_per_batch):
    landing = scratch_dir + "/landing"
    order = sorted(EXPORTED, key=lambda f: (EXPORTED[f], f)) + ["d.csv"]
    m = manifest(spark)
    two_runs(
        lambda: late_data.start_daily_freight_late_data(
            spark, landing, m, scratch_dir + "/out", scratch_dir + "/ckpt", max_files_per_trigger=files_per_batch
        ),
        landing,
        order,
    )
    sums, late = brute_late(spark)
    got = {(r.data_pedido, r.categoria): (r.orders, r.total_frete) for r in late_data.daily_freight(spark, scratch_dir + "/out").collect()}
    assert got == sums
    assert sorted((r.export_file, r.line_no) for r in late_data.late_rows(spark, scratch_dir + "/out").collect()) == late
    assert late


def test_late_data_reads_its_lines_once_before_they_are_cached(spark, scratch_dir, monkeypatch):
    land(scratch_dir + "/landing", ["a.csv", "b.csv"], 0)
    write, scans = DataFrameWriter.parquet, []

    def counted(writer, path, *args, **kwargs):
        plan = writer._df._jdf.queryExecution().executedPlan().toString()
        scans.append(len(re.findall(r"Scan ExistingRDD\w*\s*\[export_file#\w+,line_no#", plan)))
        write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", counted)
    late_data.start_daily_freight_late_data(
        spark, scratch_dir + "/landing", manifest(spark), scratch_dir + "/out", scratch_dir + "/ckpt"
    ).awaitTermination()
    assert len(scans) == 3 and scans[0] == 1


def test_late_data_of_a_file_listed_twice_or_without_a_name(spark, scratch_dir):
    lines = all_lines(spark).where("export_file = 'a.csv'")
    lines.unionByName(lines.withColumn("export_file", F.lit(None).cast("string"))).write.parquet(scratch_dir + "/landing")
    twice = manifest(spark).unionByName(manifest(spark))
    late_data.start_daily_freight_late_data(
        spark, scratch_dir + "/landing", twice, scratch_dir + "/out", scratch_dir + "/ckpt"
    ).awaitTermination()
    # its rows count once for each entry, and rows without a file are in no total
    found = [tuple(r) for r in late_data.daily_freight(spark, scratch_dir + "/out").collect()]
    assert found == [(dt.date(2025, 3, 2), "livros", 2, 11.0)]
    assert spark.read.parquet(scratch_dir + "/out/marks").first().max_date == dt.date(2025, 3, 3)


def test_lines_of_one_file_are_cleaned_by_many_tasks(spark, scratch_dir):
    landing = scratch_dir + "/landing"
    land(landing, ["a.csv"], 0)
    incremental.start_incremental_clean(
        spark, landing, scratch_dir + "/clean", scratch_dir + "/quar", scratch_dir + "/ckpt"
    ).awaitTermination()
    assert spark.read.parquet(scratch_dir + "/clean").select(F.input_file_name()).distinct().count() > 1


def test_current_orders_hold_no_state_between_batches(spark, scratch_dir):
    land(scratch_dir + "/landing", ["a.csv", "b.csv"], 0)
    latest_state.start_latest_state(
        spark, scratch_dir + "/landing", manifest(spark), scratch_dir + "/cur", scratch_dir + "/ckpt"
    ).awaitTermination()
    assert os.path.exists(scratch_dir + "/ckpt/commits") and not os.path.exists(scratch_dir + "/ckpt/state")
