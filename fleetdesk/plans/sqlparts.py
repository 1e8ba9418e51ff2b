"""Reusable fragments of the reference SQL that states what queries return.

The reference SQL runs on DuckDB over the raw tables registered as views under
their own names. Decimal division there goes through doubles, so tax removal
is written in exact integer arithmetic on cents.
"""

from __future__ import annotations

# Distinct rows of the tables that may repeat identical rows.
DISTINCT_REQUESTS = "(SELECT DISTINCT * FROM requests)"
DISTINCT_EVIDENCE = "(SELECT DISTINCT * FROM evidence)"
DISTINCT_CHANGES = "(SELECT DISTINCT * FROM request_changes)"

CHARGE_PRODUCT = """(SELECT * FROM products
  WHERE name = 'Cargo por Daños y Desgaste' AND detailed_type = 'service' AND sale_ok
  ORDER BY product_id LIMIT 1)"""

# The charge product's distinct taxes: (tax_id, company_id, rate_pct, price_included).
CHARGE_PRODUCT_TAXES = f"""(SELECT DISTINCT ON (t.tax_id) t.tax_id AS tax_id, t.company_id AS company_id,
    t.rate_pct AS rate_pct, t.price_included AS price_included
  FROM (SELECT unnest(taxes) AS t FROM {CHARGE_PRODUCT}) WHERE t.tax_id IS NOT NULL)"""


def net_sql(gross: str, rate_sum: str, has_tax: str, places: str) -> str:
    """SQL for gross without included tax, rounded half away from zero."""
    c = f"CAST(({gross}) * 100 AS HUGEINT)"
    d = f"CAST(1000000 + ({rate_sum}) * 10000 AS HUGEINT)"
    u = f"CAST(CASE least(coalesce({places}, 2), 2) WHEN 2 THEN 1 WHEN 1 THEN 10 ELSE 100 END AS HUGEINT)"
    rounded = f"(sign({c}) * ((2 * abs({c}) * 1000000 + {d} * {u}) // (2 * {d} * {u})) * {u})"
    return (
        f"CASE WHEN NOT ({has_tax}) OR ({gross}) = 0 THEN CAST({gross} AS DECIMAL(18,2)) "
        f"ELSE CAST(CAST({rounded} AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2)) END"
    )


# (request_id, gross, net) under live billing: every applicable tax included.
NET_CHARGE = f"""(SELECT r.request_id, CAST(coalesce(r.charge_amount, 0) AS DECIMAL(18,2)) AS gross,
  {net_sql('coalesce(r.charge_amount, 0)', 'coalesce(s.rate_sum, 0)', 'coalesce(s.n, 0) > 0', 'cur.decimal_places')} AS net
FROM {DISTINCT_REQUESTS} r
LEFT JOIN (SELECT r2.request_id, sum(t.rate_pct) AS rate_sum, count(t.tax_id) AS n
           FROM {DISTINCT_REQUESTS} r2 JOIN {CHARGE_PRODUCT_TAXES} t
             ON t.company_id IS NULL OR t.company_id = r2.company_id
           GROUP BY r2.request_id) s ON s.request_id = r.request_id
LEFT JOIN currencies cur ON cur.currency_id = r.currency_id)"""

# Python's str.strip() set: Unicode white space plus U+001C..U+001F.
_WS = "[\\s\\x{09}-\\x{0d}\\x{1c}-\\x{1f}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"


def strip_sql(expr: str) -> str:
    return f"regexp_replace(regexp_replace({expr}, '^{_WS}+', ''), '{_WS}+$', '')"


def unnumbered_sql(expr: str) -> str:
    return f"({expr} IS NULL OR {expr} IN ('', '/'))"
