"""Line classification against a plain-Python statement of the rules, on
random lines built from awkward pieces. All lines here are made up.

The Python side uses the csv module for splitting, str.strip/lower for
normalising, datetime for dates and float() for amounts (inputs are ASCII
digits only, where float() and the amount rule agree).
"""

import csv
import datetime
import io
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.operators import ingest

PAD = st.sampled_from(["", " ", "\t", " ", "　", "  "])
TEXT = st.sampled_from(["Livros", "Casa, Jardim", 'Melo "Bia"', "ELETRÔNICOS", "", "x", "São  Paulo", "pet shop"])
DATES = st.sampled_from(
    ["2025-01-03", "2025-1-3", "2024-02-29", "2025-02-29", "0000-01-01", "03/02/2025", "25-01-03",
     "2025-01-03 10:00", "2025-01- 3", "2025-01- 13", "", "2025-13-01", "2025-00-10", "9999-12-31", "2025-1-31"]
)
AMOUNTS = st.sampled_from(
    ["10.5", "1_000", "1__0", "_1", "+.5", "5.", "-nan", "+inf", "Infinity", "nan", "1e5", "1E-2", "1.5d",
     "0x1p3", "12,50", "", "abc", "R$ 5", "-", "null", "-2.5", "1e400", ".", "e5", "1_000.5_0"]
)
FIRST = st.sampled_from(["101", "ID_PEDIDO", " id_pedido ", "﻿ID_Pedido", "Id_Pedido", '"ID_PEDIDO"', "7"])


def quote(value: str, how: int) -> str:
    if how == 0 and not any(c in value for c in ',"'):
        return value
    if how == 2:
        return '"' + value.replace('"', '""')
    return '"' + value.replace('"', '""') + '"'


@st.composite
def lines(draw):
    fields = [draw(FIRST), draw(DATES), "CLI1", draw(TEXT), "a:1:1", draw(TEXT), draw(st.sampled_from(["ENTREGUE", "cancelado", ""])), draw(TEXT), draw(AMOUNTS)]
    fields = [draw(PAD) + f + draw(PAD) for f in fields]
    n = draw(st.integers(min_value=6, max_value=11))
    fields = (fields + ["extra", "more"])[:n]
    hows = [draw(st.integers(min_value=0, max_value=1)) for _ in fields]
    if draw(st.booleans()) and len(fields) > 3:
        hows[draw(st.integers(min_value=0, max_value=len(fields) - 1))] = 2
    text = ",".join(quote(f, h) for f, h in zip(fields, hows))
    return draw(st.sampled_from([text, text, text, "", "   ", "\t"]))


def python_outcome(line):
    if line.strip() == "":
        return "blank", None
    try:
        fields = next(csv.reader(io.StringIO(line)))
    except csv.Error:
        return "short", None
    first = fields[0].strip()
    if first.startswith("﻿"):
        first = first[1:]
    if first.upper() == "ID_PEDIDO":
        return "header", None
    if len(fields) < 9:
        return "short", None
    vals = [f.strip().lower() for f in fields[:9]]
    date = None
    if vals[1]:
        m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}| [0-9])", vals[1])
        try:
            date = datetime.date(int(m.group(1)), int(m.group(2)), int(m.group(3))) if m else None
        except ValueError:
            date = None
        if date is None:
            return "bad_date", None
    amount = None
    if vals[8]:
        try:
            amount = float(vals[8])
        except ValueError:
            return "bad_amount", None
    return "kept", vals[:1] + [date] + vals[2:8] + [amount]


def same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


@settings(max_examples=25, deadline=None)
@given(st.lists(lines(), min_size=5, max_size=40))
def test_classification_matches_python(spark, sample):
    df = spark.createDataFrame([("f", i, s) for i, s in enumerate(sample)], "export_file string, line_no bigint, line string")
    rows = {r.line_no: r for r in ingest.classify_lines(df).collect()}
    for i, line in enumerate(sample):
        outcome, values = python_outcome(line)
        r = rows[i]
        assert r.outcome == outcome, (line, r.outcome, outcome)
        if outcome == "kept":
            got = [r[c] for c in ingest.ORDER_FIELDS]
            assert all(same(a, b) for a, b in zip(got, values)), (line, got, values)
