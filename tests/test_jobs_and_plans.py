"""The file-to-file report job, the published tables, and plan shapes.

Export lines written here are made up for the test.
"""

import csv
import glob
import os

from pyspark.sql import functions as F

from orderlake.operators import ingest, reports
from orderlake.operators import tables as tables_op
from orderlake.plans import freight_report_job, tables
from orderlake.plans.common import clean
from orderlake.sources import tables as src


def read_report(path):
    rows = []
    for f in sorted(glob.glob(os.path.join(path, "part-*.csv"))):
        with open(f, newline="", encoding="utf-8") as fh:
            rows.extend(list(csv.reader(fh)))
    return rows


def test_report_job_on_parquet_lines(spark, tables_dir, scratch_dir):
    out = scratch_dir + "/report"
    freight_report_job.run(spark, src.table_path(tables_dir, src.ORDER_EXPORT_LINES), out)
    rows = read_report(out)
    assert rows[0] == ["categoria", "total_frete"]
    body = sorted((c, t) for c, t in rows[1:])
    expected = sorted((r.categoria, f"{r.total_frete:.2f}") for r in reports.freight_report(clean(spark, tables_dir)).collect())
    assert body == expected
    assert all(len(t.split(".")[1]) == 2 for _, t in body)


def test_report_job_on_raw_text_files(spark, scratch_dir):
    folder = scratch_dir + "/raw"
    os.makedirs(folder)
    with open(folder + "/vendas.csv", "w", encoding="utf-8", newline="") as fh:
        fh.write("﻿ID_Pedido,Data_Pedido,ID_Cliente,Nome_Cliente,Itens_Pedido,Categoria,Status_Entrega,Cidade_Entrega,Valor_Frete\r\n")
        fh.write('1,2025-01-01,CLI1,"Lima, Ana",A:1:1,"Cama, Mesa",ENTREGUE,Natal,10.5\r\n')
        fh.write("2,2025-01-02,CLI2,Rui,A:1:1,,ENTREGUE,Natal,2\r\n")
        fh.write("3,2025-01-03,CLI3,Eva,A:1:1,\"Liv\"\"ros\",CANCELADO,Natal,1.25\r\n")
    out = scratch_dir + "/report"
    freight_report_job.run(spark, folder, out, text=True, with_status=True)
    rows = read_report(out)
    assert rows[0] == ["status_entrega", "categoria", "total_frete"]
    assert sorted(map(tuple, rows[1:])) == sorted(
        [("entregue", "cama, mesa", "10.50"), ("entregue", "", "2.00"), ("cancelado", 'liv"ros', "1.25")]
    )
    text = open(glob.glob(out + "/part-*.csv")[0], encoding="utf-8").read()
    assert 'entregue,"cama, mesa",10.50' in text
    assert "entregue,,2.00" in text


def test_header_only_input_gives_header_only_report(spark, scratch_dir):
    folder = scratch_dir + "/raw"
    os.makedirs(folder)
    with open(folder + "/vendas.csv", "w", encoding="utf-8") as fh:
        fh.write("ID_Pedido,Data_Pedido,ID_Cliente,Nome_Cliente,Itens_Pedido,Categoria,Status_Entrega,Cidade_Entrega,Valor_Frete\n")
    out = scratch_dir + "/report"
    freight_report_job.run(spark, folder, out, text=True)
    rows = read_report(out)
    assert rows in ([["categoria", "total_frete"]], [])


def test_partitioned_table_rerun_keeps_one_copy(spark, tables_dir, scratch_dir):
    path = scratch_dir + "/by_month"
    first = tables.write_clean_orders_partitioned(spark, tables_dir, path).count()
    again = tables.write_clean_orders_partitioned(spark, tables_dir, path)
    assert again.count() == first == clean(spark, tables_dir).count()
    assert again.where(F.col("data_pedido").isNull() != F.col("order_month").isNull()).count() == 0
    assert any(d.endswith("__HIVE_DEFAULT_PARTITION__") for d in os.listdir(path))


def test_backfill_replaces_only_window_files(spark, tables_dir, scratch_dir):
    lines = src.export_lines(spark, tables_dir)
    manifest = src.export_files(spark, tables_dir)
    path = scratch_dir + "/clean_by_day"
    tables_op.write_clean_order_table(lines, manifest, path)
    before = spark.read.parquet(path).cache()
    lo, hi = manifest.select(F.min("exported_at"), F.max("exported_at")).first()
    window = manifest.where((F.col("exported_at") >= lo) & (F.col("exported_at") < hi)).select("export_file")
    stale = spark.read.parquet(path).join(window, "export_file", "left_semi").withColumn("status_entrega", F.lit("x"))
    # made-up rows for a listed file that delivered no lines: they must vanish
    undelivered = manifest.join(lines.select("export_file").distinct(), "export_file", "left_anti").where(
        (F.col("exported_at") >= lo) & (F.col("exported_at") < hi)
    )
    ghost = stale.limit(3).drop("export_file", "export_date").crossJoin(
        undelivered.select("export_file", F.to_date("exported_at").alias("export_date")).limit(1)
    )
    stale = stale.unionByName(ghost)
    stale.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("export_date").parquet(path)
    assert spark.read.parquet(path).join(undelivered, "export_file", "left_semi").count() > 0
    got = tables.reprocess_export_window(spark, tables_dir, path, lo, hi, scratch_dir + "/stage1")
    expected = ingest.clean_orders(lines.join(window, "export_file", "left_semi"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    after = spark.read.parquet(path)
    others_before = sorted(map(tuple, before.join(window, "export_file", "left_anti").collect()))
    assert sorted(map(tuple, after.join(window, "export_file", "left_anti").select(*before.columns).collect())) == others_before
    tables.reprocess_export_window(spark, tables_dir, path, lo, hi, scratch_dir + "/stage2")
    assert spark.read.parquet(path).count() == after.count()


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_one_shuffle_no_python(spark, tables_dir, scratch_dir):
    many = scratch_dir + "/lines"
    spark.read.parquet(src.table_path(tables_dir, src.ORDER_EXPORT_LINES)).repartition(16).write.parquet(many)
    report = reports.freight_report(ingest.clean_orders(src.spread_partitions(spark.read.parquet(many))))
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1, plan
    assert "RoundRobinPartitioning" not in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    optimized = report._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("csv") <= 1 or "regexp_extract_all" in optimized
    scan = report._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<line:string>" in scan or "line:string" in scan


def test_quarantine_and_clean_tables(spark, tables_dir, scratch_dir):
    from orderlake.plans import ingest as ingest_plans

    q = ingest_plans.write_quarantine(spark, tables_dir, scratch_dir + "/quarantine")
    outcomes = ingest_plans.line_outcomes(spark, tables_dir)
    assert q.count() == outcomes.where(F.col("outcome") != "kept").count()
    assert q.where(F.col("line").isNull()).count() == 0
    t = tables.publish_clean_orders(spark, tables_dir, scratch_dir + "/clean")
    assert t.count() == clean(spark, tables_dir).count()


def test_sequence_within_key_spreads_a_hot_key(spark):
    from pyspark.sql import Window

    from orderlake.operators.ranking import sequence_within_key

    # one key holds most rows; ties in the first order column are broken by the second
    rows = [("hot", i // 3, i, f"s{i % 4}") for i in range(300)] + [(f"k{i}", 0, i, f"s{i}") for i in range(40)]
    df = spark.createDataFrame(rows, "k string, a int, b int, s string")
    got = sequence_within_key(df, "k", ["a", "b"], "s", slices=7, running="b")
    w = Window.partitionBy("k").orderBy("a", "b")
    want = df.select(
        "*",
        F.row_number().over(w).alias("seq"),
        F.lag("s").over(w).alias("previous"),
        F.sum("b").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("double").alias("running_total"),
    )
    got_rows = sorted((r.k, r.a, r.b, r.s, r.seq, r.previous, float(r.running_total)) for r in got.collect())
    want_rows = sorted((r.k, r.a, r.b, r.s, r.seq, r.previous, float(r.running_total)) for r in want.collect())
    assert got_rows == want_rows


def test_utc_date_ignores_session_time_zone(spark):
    from orderlake.functions.parse import utc_date

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        # 01:30 UTC on 2 March is still 1 March in Sao Paulo
        df = spark.sql("SELECT TIMESTAMP '2025-03-02 01:30:00 UTC' AS ts")
        assert str(df.select(utc_date(F.col("ts")).alias("d")).first().d) == "2025-03-02"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_scan_text_lines_numbers_lines_exactly(spark, scratch_dir):
    from orderlake.sources.text_files import scan_text_lines

    # made-up export files: with and without a final newline, CRLF, blank lines
    files = {
        "a.csv": "h\n1,x\n\n2,y\n",
        "b.csv": "h\r\n1,x\r\n2,y",
        "c.csv": "\n\nonly\n",
    }
    for name, text in files.items():
        with open(f"{scratch_dir}/{name}", "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    got = sorted((r.export_file.rsplit("/", 1)[-1], r.line_no, r.line) for r in scan_text_lines(spark, scratch_dir).collect())
    want = []
    for name, text in files.items():
        parts = text.split("\n")
        if text.endswith("\n"):
            parts = parts[:-1]
        want += [(name, i + 1, line) for i, line in enumerate(parts)]
    assert got == sorted(want)


def test_one_large_text_file_is_numbered_by_many_tasks(spark, scratch_dir):
    from orderlake.sources.text_files import scan_text_lines, text_lines

    want = [f"{i},{'x' * (i * 37 % 211)}" for i in range(5000)]
    with open(f"{scratch_dir}/large.csv", "w", encoding="utf-8") as fh:
        fh.write("\ufeff" + "\n".join(want) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
        assert text_lines(spark, scratch_dir).rdd.getNumPartitions() > 5
        got = {r.line_no: r.line for r in scan_text_lines(spark, scratch_dir).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == dict(enumerate(want, 1))


def test_jobs_on_current_orders_shuffle_only_their_fields(spark, tables_dir):
    from orderlake.plans import orders

    plan = plan_text(orders.cancellation_rate_by_month(spark, tables_dir))
    assert "itens_pedido" not in plan and "nome_cliente" not in plan and "cidade_entrega" not in plan


def test_spread_leaves_partitioned_inputs_alone(spark, tables_dir, scratch_dir):
    many = scratch_dir + "/many"
    spark.read.parquet(src.table_path(tables_dir, src.ORDER_EXPORT_LINES)).repartition(24).write.parquet(many)
    df = spark.read.parquet(many)
    assert src.spread_partitions(df) is df
    single = spark.read.parquet(src.table_path(tables_dir, src.ORDER_EXPORT_LINES)).coalesce(1)
    assert src.spread_partitions(single).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_backfill_never_deals_the_table_by_its_dates(spark):
    table = spark.range(100).select("id", F.expr("if(id % 2 = 0, null, date'2025-01-01')").alias("export_date"))
    dates = table.select(F.col("export_date").alias("touched")).distinct()
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the tables were large
    try:
        found = tables_op.rows_on_dates(table, dates)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert found.count() == 100
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
