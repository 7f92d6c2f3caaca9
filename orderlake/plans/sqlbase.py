"""DuckDB SQL that states what the core views return.

These are independent statements of the cleaning and versioning rules,
written for DuckDB over the raw tables registered as views under their
table names. Tests run them next to the Spark jobs and compare results.
Query modules compose their own statements with :func:`with_views`.
"""

from __future__ import annotations

from orderlake.functions.text import WHITESPACE

# DuckDB expression for the whitespace set, as a chain of chr() calls.
WS = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"


def _field(i: int) -> str:
    return f"lower(trim(coalesce(f[{i}], ''), {WS}))"


CLASSIFIED_LINES_SQL = f"""
SELECT export_file, line_no, line,
  CASE WHEN is_blank THEN 'blank'
       WHEN is_header THEN 'header'
       WHEN n_fields < 9 THEN 'short'
       WHEN date_text <> '' AND data_pedido IS NULL THEN 'bad_date'
       WHEN amount_text <> '' AND valor_frete IS NULL THEN 'bad_amount'
       ELSE 'kept' END AS outcome,
  id_pedido, data_pedido, id_cliente, nome_cliente, itens_pedido, categoria,
  status_entrega, cidade_entrega, valor_frete
FROM (
  SELECT *,
    CASE WHEN date_text <> ''
          AND regexp_full_match(date_text, '[0-9]{{4}}-[0-9]{{1,2}}-([0-9]{{1,2}}| [1-9])')
          AND NOT starts_with(date_text, '0000')
         THEN try(make_date(CAST(split_part(date_text, '-', 1) AS INTEGER),
                            CAST(split_part(date_text, '-', 2) AS INTEGER),
                            CAST(trim(split_part(date_text, '-', 3)) AS INTEGER))) END AS data_pedido,
    CASE WHEN amount_text <> ''
          AND regexp_full_match(amount_bare,
                '[+-]?(?:(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:e[+-]?[0-9]+)?|inf|infinity|nan)')
         THEN TRY_CAST(amount_bare AS DOUBLE) END AS valor_frete
  FROM (
    SELECT *,
      regexp_replace(
        regexp_replace(regexp_replace(amount_text, '([0-9])_([0-9])', '\\1\\2', 'g'),
                       '([0-9])_([0-9])', '\\1\\2', 'g'),
        '^[+-](nan)$', '\\1') AS amount_bare
    FROM (
      SELECT export_file, line_no, line,
        trim(line, {WS}) = '' AS is_blank,
        upper(regexp_replace(trim(coalesce(f[1], ''), {WS}), '^' || chr(65279), '')) = 'ID_PEDIDO' AS is_header,
        len(f) AS n_fields,
        {_field(1)} AS id_pedido,
        {_field(2)} AS date_text,
        {_field(3)} AS id_cliente,
        {_field(4)} AS nome_cliente,
        {_field(5)} AS itens_pedido,
        {_field(6)} AS categoria,
        {_field(7)} AS status_entrega,
        {_field(8)} AS cidade_entrega,
        {_field(9)} AS amount_text
      FROM (
        SELECT export_file, line_no, coalesce(line, '') AS line,
          CASE WHEN strpos(coalesce(line, ''), '"') > 0 THEN
            list_transform(
              regexp_extract_all(',' || line, ',("(?:[^"]|"")*(?:"[^,]*)?|[^,]*)', 1),
              lambda x: CASE WHEN starts_with(x, '"')
                        THEN replace(regexp_extract(x, '^"((?:[^"]|"")*)', 1), '""', '"')
                             || regexp_extract(x, '(?s)^"(?:[^"]|"")*"(.*)$', 1)
                        ELSE x END)
          ELSE string_split(coalesce(line, ''), ',') END AS f
        FROM order_export_lines
      )
    )
  )
)
"""

CLEAN_ORDERS_SQL = """
SELECT export_file, line_no, id_pedido, data_pedido, id_cliente, nome_cliente,
       itens_pedido, categoria, status_entrega, cidade_entrega, valor_frete
FROM classified_lines WHERE outcome = 'kept'
"""

# Versions of an order: clean rows ordered by the file's manifest time
# (unlisted files first), then file name, then line number.
ORDER_VERSIONS_SQL = """
SELECT c.*, m.exported_at,
  row_number() OVER (PARTITION BY c.id_pedido
                     ORDER BY m.exported_at ASC NULLS FIRST, c.export_file, c.line_no) AS version,
  count(*) OVER (PARTITION BY c.id_pedido) AS versions
FROM clean_orders c LEFT JOIN export_files m ON c.export_file = m.export_file
"""

LATEST_ORDER_STATE_SQL = """
SELECT id_pedido, data_pedido, id_cliente, nome_cliente, itens_pedido, categoria,
       status_entrega, cidade_entrega, valor_frete, versions, exported_at
FROM order_versions WHERE version = versions
"""

_VIEWS = {
    "classified_lines": CLASSIFIED_LINES_SQL,
    "clean_orders": CLEAN_ORDERS_SQL,
    "order_versions": ORDER_VERSIONS_SQL,
    "latest_order_state": LATEST_ORDER_STATE_SQL,
}
_DEPENDS = {
    "classified_lines": (),
    "clean_orders": ("classified_lines",),
    "order_versions": ("clean_orders",),
    "latest_order_state": ("order_versions",),
}


def with_views(body: str, *views: str) -> str:
    """Prefix ``body`` with the named core views (and what they need) as CTEs."""
    order: list[str] = []

    def add(v: str) -> None:
        for dep in _DEPENDS[v]:
            add(dep)
        if v not in order:
            order.append(v)

    for v in views:
        add(v)
    ctes = ",\n".join(f"{v} AS ({_VIEWS[v]})" for v in order)
    stripped = body.lstrip()
    if stripped[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{stripped[5:]}"
    return f"WITH {ctes}\n{body}"
