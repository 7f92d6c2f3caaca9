"""Split one CSV line into its fields, inside the JVM.

Dialect: comma separator, ``"`` quoting, ``""`` for a literal quote inside a
quoted field. A quote only opens a quoted field at the start of a field;
text after the closing quote is kept literally up to the next comma; an
unclosed quote takes the rest of the line. Lines never span rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field, preceded by a comma (the line is prefixed with one). A quoted
# field is the opening quote, quote-free text or doubled quotes, then an
# optional closing quote and trailing text up to the next comma.
_FIELD_RE = r',("(?:[^"]|"")*+(?:"[^,]*+)?|[^,]*+)'
# The inside of a quoted field and the text after its closing quote.
_QUOTED_INNER_RE = r'^"((?:[^"]|"")*+)'
_QUOTED_TAIL_RE = r'(?s)^"(?:[^"]|"")*+"(.*)$'


def _unquote(field: Column) -> Column:
    inner = F.replace(F.regexp_extract(field, _QUOTED_INNER_RE, 1), F.lit('""'), F.lit('"'))
    tail = F.regexp_extract(field, _QUOTED_TAIL_RE, 1)
    return F.when(field.startswith('"'), F.concat(inner, tail)).otherwise(field)


def raw_fields(line: Column) -> Column:
    """``array<string>`` of the line's fields as written (quotes still in
    place). Lines without any quote take the fast path of a plain split on
    commas. The number of fields is its size."""
    quoted = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_RE), 1)
    return F.when(F.instr(line, '"') > 0, quoted).otherwise(F.split(line, ",", -1))


def field(raw: Column, i: int) -> Column:
    """Field ``i`` (0-based) of a :func:`raw_fields` array with its quotes
    removed; NULL when the line has fewer fields. Plain expressions only,
    so it stays inside whole-stage code generation."""
    return _unquote(F.get(raw, i))


def csv_fields(line: Column) -> Column:
    """``array<string>`` of all the line's fields, quotes removed."""
    quoted = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_RE), 1), _unquote
    )
    return F.when(F.instr(line, '"') > 0, quoted).otherwise(F.split(line, ",", -1))
