"""The JVM CSV split agrees with Python's csv reader on the dialect."""

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlake.functions.csvline import csv_fields

TRICKY = [
    "a,b,c",
    "a,,b,",
    ",",
    ",,,,,,,,",
    '"Melo, ""Bia"", Jr",x',
    'x,"abc,def',
    '"a,b"c,d',
    '"",x',
    '"ab""',
    'a"b,c',
    ' "q",x',
    '"x"""',
    '1,2,3,"a,b"",c",5',
]


def python_fields(line: str) -> list[str]:
    return next(csv.reader(io.StringIO(line)), [])


def spark_fields(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    rows = df.select("i", csv_fields(F.col("line")).alias("f")).orderBy("i").collect()
    return [r.f for r in rows]


def test_tricky_lines_match_python_csv(spark):
    got = spark_fields(spark, TRICKY)
    for line, fields in zip(TRICKY, got):
        assert fields == python_fields(line), line


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet='ab,"; ', min_size=1, max_size=25), min_size=1, max_size=20))
def test_random_lines_match_python_csv(spark, lines):
    got = spark_fields(spark, lines)
    for line, fields in zip(lines, got):
        assert fields == python_fields(line), line
