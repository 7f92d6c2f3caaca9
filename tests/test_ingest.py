"""Line outcomes and the freight report on a small hand-made export file.

The lines below are made up for the test: a header, blanks, quoting, short
and long rows, bad dates and amounts, repeated rows and odd keys.
"""

import pytest
from pyspark.sql import functions as F

from orderlake.operators import ingest, reports

HEADER = "ID_Pedido,Data_Pedido,ID_Cliente,Nome_Cliente,Itens_Pedido,Categoria,Status_Entrega,Cidade_Entrega,Valor_Frete"
LINES = [
    (HEADER, "header"),
    ("101,2024-01-05,CLI100, Ana Lima ,E01:1599.9:1,Eletrônicos,ENTREGUE,Recife,10.5", "kept"),
    ("102,2024-01-06,CLI101,Rui,E02:4299.0:2;E05:129.9:1,eletrônicos, Entregue ,,20.25", "kept"),
    ('103,2024-02-29,CLI102,"Melo, ""Bia"", Jr",E03:899.5:1,ELETRÔNICOS,CANCELADO,Natal,5.0', "kept"),
    ("104,2024-03-01,CLI103,Caio,L01:55.0:1,Livros,EM_TRANSITO,Belém,7.0", "kept"),
    ("", "blank"),
    ("id_pedido ,2024-01-01,x,x,x,Livros,ENTREGUE,x,999", "header"),
    ("105,2024-03-02,CLI104,Eva,L02:49.9:1,Livros,ENTREGUE,Natal", "short"),
    ("106,2024-03-03,CLI104,Eva,L02:49.9:1,Livros,ENTREGUE,Natal,8.0,x,y", "kept"),
    ("107,2024-03-04,CLI104,Eva,L02:49.9:1,Livros,ENTREGUE,Natal,1.0,", "kept"),
    ("108,2024-3-5,CLI105,Ivo,L03:79.9:1,Livros,ENTREGUE,Natal,2.0", "kept"),
    ("109,,CLI105,Ivo,L03:79.9:1,Livros,ENTREGUE,Natal,4.0", "kept"),
    ("110,2023-02-29,CLI105,Ivo,L03:79.9:1,Livros,ENTREGUE,Natal,100", "bad_date"),
    ("111,2024-03-06 10:00:00,CLI105,Ivo,L03:79.9:1,Livros,ENTREGUE,Natal,200", "bad_date"),
    ('112,2024-03-07,CLI106,Lia,L04:38.0:1,Livros,CANCELADO,Natal,"12,50"', "bad_amount"),
    ("113,2024-03-08,CLI106,Lia,L04:38.0:1,Livros,CANCELADO,Natal,1.5d", "bad_amount"),
    ("114,2024-03-09,CLI106,Lia,L04:38.0:1,Livros,CANCELADO,Natal,1E1", "kept"),
    ("115,2024-03-10,CLI106,Lia,L04:38.0:1,Livros,CANCELADO,Natal,-2.5", "kept"),
    ("116,2024-03-11,CLI107,Téo,L05:62.5:1,,ENTREGUE,Natal,3.0", "kept"),
    ('117,2024-03-12,CLI107,Téo,CJ01:249.9:1,"Casa, Jardim",ENTREGUE,Natal,6.0', "kept"),
    ("101,2024-01-05,CLI100, Ana Lima ,E01:1599.9:1,Eletrônicos,ENTREGUE,Recife,10.5", "kept"),
    ("118,2024-03-13,CLI108,Gil,E04:1100.0:1,Eletronicos,ENTREGUE,Natal,9.0", "kept"),
    ("119,2024-03-14,CLI108,Gil,E04:1100.0:1,Eletronicos,CANCELADO,Natal,9.0", "kept"),
    ("120,2024-03-15,CLI109,Sol,L06:45.0:1,Livros,EM_TRANSITO,Natal,", "kept"),
    ('121,2024-03-16,CLI109,"Sol,L06:45.0:1,Livros,ENTREGUE,Natal,400', "short"),
    ("﻿ID_Pedido,Data_Pedido,x", "header"),
    ("\t  ", "blank"),
    ("122,2024-03-17,CLI110,Ana,L01:1:1,Livros,ENTREGUE,Natal,1_000\r", "kept"),
    ("123,2024-03-18,CLI110,Ana,L01:1:1,Livros,EM_TRANSITO,Natal,1__0", "bad_amount"),
    ("124,0000-01-01,CLI110,Ana,L01:1:1,Livros,EM_TRANSITO,Natal,1", "bad_date"),
    ("125,2024-03-19,CLI110,Ana,L01:1:1,Livros,EM_TRANSITO,Natal,-nan", "kept"),
    ("126,2024-03-19,CLI110,Ana,L01:1:1,Livros,EM_TRANSITO,Natal,0x1p3", "bad_amount"),
]

EXPECTED_TOTALS = {
    ("cancelado", "eletronicos"): 9.0,
    ("cancelado", "eletrônicos"): 5.0,
    ("cancelado", "livros"): 7.5,
    ("entregue", ""): 3.0,
    ("entregue", "casa, jardim"): 6.0,
    ("entregue", "eletronicos"): 9.0,
    ("entregue", "eletrônicos"): 41.25,
    ("entregue", "livros"): 1015.0,
}


@pytest.fixture()
def lines(spark):
    rows = [("made_up.csv", i + 1, text) for i, (text, _) in enumerate(LINES)]
    return spark.createDataFrame(rows, "export_file string, line_no bigint, line string")


def test_outcomes(lines):
    got = {r.line_no: r.outcome for r in ingest.line_outcomes(lines).collect()}
    assert got == {i + 1: outcome for i, (_, outcome) in enumerate(LINES)}


def test_clean_rows_are_the_kept_lines(lines):
    clean = ingest.clean_orders(lines)
    kept = {i + 1 for i, (_, o) in enumerate(LINES) if o == "kept"}
    assert {r.line_no for r in clean.collect()} == kept
    row = clean.where(F.col("line_no") == 4).first()
    assert row.nome_cliente == 'melo, "bia", jr'
    assert row.status_entrega == "cancelado"
    assert str(row.data_pedido) == "2024-02-29"
    assert clean.where(F.col("line_no") == 11).first().data_pedido.isoformat() == "2024-03-05"
    assert clean.where(F.col("line_no") == 12).first().data_pedido is None
    assert clean.where(F.col("line_no") == 24).first().valor_frete is None
    assert clean.where(F.col("line_no") == 28).first().valor_frete == 1000.0


def test_freight_report_by_status(lines):
    clean = ingest.clean_orders(lines)
    got = {(r.status_entrega, r.categoria): r.total_frete for r in reports.freight_report(clean, include_status=True).collect()}
    assert got == EXPECTED_TOTALS


def test_report_without_status_is_the_status_report_projected(lines):
    clean = ingest.clean_orders(lines)
    plain = sorted(tuple(r) for r in reports.freight_report(clean).collect())
    assert plain == sorted((c, t) for (_, c), t in EXPECTED_TOTALS.items())


def test_union_of_branches_equals_single_aggregation(lines):
    clean = ingest.clean_orders(lines)
    branches = [
        reports.sum_freight_by_category(reports.project_category_freight(reports.filter_status(clean, s)))
        for s in reports.COUNTED_STATUSES
    ]
    union = sorted(tuple(r) for r in reports.union_totals(*branches).collect())
    assert union == sorted(tuple(r) for r in reports.freight_report(clean).collect())


def test_strict_report_ignores_empty_freight_of_other_statuses(lines):
    # line 24 is in transit with an empty freight: not counted, no failure
    clean = ingest.clean_orders(lines)
    got = {(r.status_entrega, r.categoria): r.total_frete for r in reports.freight_report_strict(clean).collect()}
    assert got == EXPECTED_TOTALS


def test_strict_report_fails_on_empty_freight(lines, spark):
    extra = spark.createDataFrame(
        [("made_up.csv", 999, "127,2024-03-20,CLI111,Bia,L01:1:1,Livros,ENTREGUE,Natal,")],
        "export_file string, line_no bigint, line string",
    )
    clean = ingest.clean_orders(lines.unionByName(extra))
    with pytest.raises(Exception, match="empty valor_frete"):
        reports.freight_report_strict(clean).collect()


def test_outcome_counts_sum_to_lines(lines):
    counts = ingest.outcome_counts_by_file(lines).collect()
    assert sum(r.lines for r in counts) == len(LINES)


def test_stepwise_pipeline_equals_fused(lines):
    from orderlake.operators import steps

    fused = ingest.clean_orders(lines)
    stepwise = steps.clean_orders_stepwise(lines)
    assert fused.count() == stepwise.count()
    assert fused.exceptAll(stepwise).count() == 0 and stepwise.exceptAll(fused).count() == 0


def test_stepwise_pipeline_equals_fused_on_tables(spark, tables_dir, odd_dir):
    from orderlake.operators import steps
    from orderlake.sources.tables import export_lines

    for folder in (tables_dir, odd_dir):
        lines = export_lines(spark, folder)
        a = ingest.clean_orders(lines)
        b = steps.clean_orders_stepwise(lines)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_export_header_names_are_the_order_fields():
    from orderlake.operators import steps

    assert tuple(n.lower() for n in steps.EXPORT_HEADER) == ingest.ORDER_FIELDS


def test_report_survives_reordering_repartitioning_and_extra_headers(spark, tables_dir):
    from orderlake.sources.tables import export_lines

    lines = export_lines(spark, tables_dir)
    base = {(r.status_entrega, r.categoria): r.total_frete for r in reports.freight_report(ingest.clean_orders(lines), include_status=True).collect()}
    shuffled = lines.repartition(13, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=5))
    # made-up header lines, in the casing and padding variants senders use
    headers = spark.createDataFrame(
        [("extra.csv", i, h) for i, h in enumerate([HEADER, " id_pedido ,x", "﻿ID_PEDIDO", '"ID_Pedido",a,b,c,d,e,f,g,h'])],
        "export_file string, line_no bigint, line string",
    )
    for variant in (shuffled, shuffled.unionByName(headers)):
        got = {(r.status_entrega, r.categoria): r.total_frete for r in reports.freight_report(ingest.clean_orders(variant), include_status=True).collect()}
        assert got.keys() == base.keys()
        for k in base:
            assert got[k] == pytest.approx(base[k], abs=0.011)
