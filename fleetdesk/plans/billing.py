"""Billing queries over a folder of desk tables: the charge product, taxes,
net amounts, charge rows, the upsert, and billing checks.

Each function takes (spark, folder) and returns a DataFrame. The constants
named ``*_SQL`` state the same results in SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetdesk.operators import billing, tax
from fleetdesk.plans import params
from fleetdesk.plans.sqlparts import (
    CHARGE_PRODUCT,
    CHARGE_PRODUCT_TAXES,
    DISTINCT_REQUESTS,
    NET_CHARGE,
    net_sql,
    strip_sql,
)
from fleetdesk.sources.tables import Tables


def charge_product(spark: SparkSession, folder: str) -> DataFrame:
    """The product used for damage charges (at most one row)."""
    return tax.charge_product(Tables(spark, folder).products).select("product_id", "name")


CHARGE_PRODUCT_SQL = f"SELECT product_id, name FROM {CHARGE_PRODUCT}"


def company_taxes(spark: SparkSession, folder: str) -> DataFrame:
    """Per product and request company, the product's applicable sale taxes."""
    t = Tables(spark, folder)
    return tax.company_taxes(t.products, t.requests)


COMPANY_TAXES_SQL = f"""
WITH taxes AS (
  SELECT DISTINCT ON (product_id, t.tax_id) product_id, t.tax_id AS tax_id, t.company_id AS tax_company,
         t.rate_pct AS rate_pct, t.price_included AS price_included
  FROM (SELECT product_id, unnest(taxes) AS t FROM products) WHERE t.tax_id IS NOT NULL),
companies AS (SELECT DISTINCT company_id FROM requests)
SELECT product_id, c.company_id, tax_id, rate_pct, price_included
FROM taxes JOIN companies c ON taxes.tax_company IS NULL OR taxes.tax_company = c.company_id
"""


def net_charge(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's damage amount without tax, every tax treated as included."""
    t = Tables(spark, folder)
    return tax.net_charge(t.requests, tax.fetch_charge_product(t.products), t.currencies)


NET_CHARGE_SQL = f"SELECT * FROM {NET_CHARGE}"


def charge_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The damage charge each request with a rental line should carry."""
    t = Tables(spark, folder)
    # Only requests with a rental line are billed; filtering first lets the
    # filter reach the scan.
    billable = t.distinct_where("requests", F.col("rental_line_id").isNotNull())
    return billing.charge_rows(billable, tax.fetch_charge_product(t.products), t.currencies, params.AS_OF, params.TZ)


CHARGE_ROWS_SQL = f"""
SELECT r.rental_line_id, r.request_id, DATE '2024-12-31' AS charge_date,
       (SELECT product_id FROM {CHARGE_PRODUCT}) AS product_id, 1.0::DOUBLE AS quantity,
       n.net AS amount, {strip_sql("coalesce(r.report_number, '')")} AS description
FROM {DISTINCT_REQUESTS} r JOIN {NET_CHARGE} n USING (request_id)
WHERE r.rental_line_id IS NOT NULL
"""


def existing_charge(spark: SparkSession, folder: str) -> DataFrame:
    """The charge a sync would update for each rental line and request pair."""
    return billing.existing_charge(Tables(spark, folder).rental_charges)


EXISTING_CHARGE_SQL = """
SELECT rental_line_id, request_id, min(charge_id) AS charge_id, count(*) AS n_charges
FROM rental_charges WHERE rental_line_id IS NOT NULL AND request_id IS NOT NULL
GROUP BY rental_line_id, request_id
"""


def charge_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The charges table after upserting every request's damage charge."""
    t = Tables(spark, folder)
    rows = billing.charge_rows(t.requests, tax.fetch_charge_product(t.products), t.currencies, params.AS_OF, params.TZ)
    return billing.charge_upsert(t.rental_charges, rows)


CHARGE_UPSERT_SQL = f"""
WITH rows AS ({CHARGE_ROWS_SQL}),
target AS (SELECT rental_line_id, request_id, min(charge_id) AS charge_id FROM rental_charges
           WHERE rental_line_id IS NOT NULL AND request_id IS NOT NULL GROUP BY ALL),
upd AS (SELECT target.charge_id, rows.* EXCLUDE (rental_line_id, request_id)
        FROM rows JOIN target USING (rental_line_id, request_id)),
ins AS (SELECT rows.* FROM rows ANTI JOIN target USING (rental_line_id, request_id))
SELECT c.charge_id, c.rental_line_id, c.request_id,
       CASE WHEN u.charge_id IS NULL THEN c.charge_date ELSE u.charge_date END AS charge_date,
       CASE WHEN u.charge_id IS NULL THEN c.product_id ELSE u.product_id END AS product_id,
       CASE WHEN u.charge_id IS NULL THEN c.quantity ELSE u.quantity END AS quantity,
       CASE WHEN u.charge_id IS NULL THEN c.amount ELSE u.amount END AS amount,
       CASE WHEN u.charge_id IS NULL THEN c.description ELSE u.description END AS description
FROM rental_charges c LEFT JOIN upd u USING (charge_id)
UNION ALL
SELECT (SELECT coalesce(max(charge_id), 0) FROM rental_charges) + row_number() OVER (ORDER BY request_id),
       rental_line_id, request_id, charge_date, product_id, quantity, amount, description
FROM ins
"""


def rental_currency_update(spark: SparkSession, folder: str) -> DataFrame:
    """Rental lines with the service currency of their last billed request."""
    t = Tables(spark, folder)
    return billing.rental_currency_update(t.rental_lines, t.requests).select(
        "rental_line_id", "service_currency_id", "partner_id", "vehicle_id", "start_date", "end_date"
    )


RENTAL_CURRENCY_UPDATE_SQL = f"""
WITH w AS (SELECT rental_line_id, arg_max(currency_id, request_id) AS cur FROM {DISTINCT_REQUESTS}
           WHERE rental_line_id IS NOT NULL AND currency_id IS NOT NULL GROUP BY rental_line_id)
SELECT l.rental_line_id, coalesce(w.cur, l.service_currency_id) AS service_currency_id,
       l.partner_id, l.vehicle_id, l.start_date, l.end_date
FROM rental_lines l LEFT JOIN w USING (rental_line_id)
"""


def fiscal_tax_map(spark: SparkSession, folder: str) -> DataFrame:
    """The charge product's taxes per request after the partner's fiscal position."""
    t = Tables(spark, folder)
    return tax.fiscal_tax_map(t.requests, t.partners, tax.fetch_charge_product(t.products))


_FISCAL_TAXES = f"""(
WITH r AS (SELECT DISTINCT request_id, coalesce(company_id, 1) AS c, partner_id FROM {DISTINCT_REQUESTS}),
base AS (SELECT r.request_id, r.partner_id, t.tax_id FROM r JOIN {CHARGE_PRODUCT_TAXES} t
         ON t.company_id IS NULL OR t.company_id = r.c),
rules AS (SELECT partner_id, unnest(fiscal_tax_map) AS rule FROM partners
          WHERE fiscal_tax_map IS NOT NULL AND len(fiscal_tax_map) > 0),
has_rules AS (SELECT DISTINCT partner_id FROM rules)
SELECT DISTINCT request_id, tax_id FROM (
  SELECT b.request_id, b.tax_id FROM base b
  WHERE b.partner_id IS NULL OR b.partner_id NOT IN (SELECT partner_id FROM has_rules)
     OR NOT EXISTS (SELECT 1 FROM rules x WHERE x.partner_id = b.partner_id AND x.rule.src_tax_id = b.tax_id)
  UNION ALL
  SELECT b.request_id, x.rule.dst_tax_id FROM base b JOIN rules x
    ON x.partner_id = b.partner_id AND x.rule.src_tax_id = b.tax_id
  WHERE x.rule.dst_tax_id IS NOT NULL))"""

FISCAL_TAX_MAP_SQL = f"SELECT * FROM {_FISCAL_TAXES}"


def net_amount_declared(spark: SparkSession, folder: str) -> DataFrame:
    """Untaxed amounts honouring each tax's own included flag and fiscal position."""
    t = Tables(spark, folder)
    return tax.net_amount_declared(
        t.requests, t.partners, t.products, tax.fetch_charge_product(t.products), t.currencies
    )


_DECLARED_NET = f"""(
WITH catalog AS (SELECT t.tax_id AS tax_id, first(t.rate_pct) AS rate_pct, bool_or(t.price_included) AS inc
                 FROM (SELECT unnest(taxes) AS t FROM products) WHERE t.tax_id IS NOT NULL GROUP BY t.tax_id),
sums AS (SELECT m.request_id, sum(CASE WHEN c.inc THEN c.rate_pct ELSE 0 END) AS inc, count(*) AS n
         FROM {_FISCAL_TAXES} m JOIN catalog c USING (tax_id) GROUP BY m.request_id)
SELECT r.request_id, CAST(coalesce(r.charge_amount, 0) AS DECIMAL(18,2)) AS gross,
  {net_sql('coalesce(r.charge_amount, 0)', 'coalesce(s.inc, 0)', 'coalesce(s.n, 0) > 0', 'cur.decimal_places')} AS net
FROM {DISTINCT_REQUESTS} r LEFT JOIN sums s USING (request_id)
LEFT JOIN currencies cur ON cur.currency_id = coalesce(r.currency_id, r.company_currency_id))"""

NET_AMOUNT_DECLARED_SQL = f"SELECT * FROM {_DECLARED_NET}"


def net_method_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Requests whose live (all-included) net differs from the declared-flag net."""
    t = Tables(spark, folder)
    product = tax.fetch_charge_product(t.products)
    live = tax.net_charge(t.requests, product, t.currencies).withColumnRenamed("net", "live_net")
    declared = tax.net_amount_declared(t.requests, t.partners, t.products, product, t.currencies).select(
        "request_id", F.col("net").alias("declared_net")
    )
    return (
        live.join(declared, "request_id")
        .filter(F.col("live_net") != F.col("declared_net"))
        .select(
            "request_id",
            "gross",
            "live_net",
            "declared_net",
            (F.col("declared_net") - F.col("live_net")).cast("decimal(19,2)").alias("difference"),
        )
    )


NET_METHOD_DIFFERENCES_SQL = f"""
SELECT l.request_id, l.gross, l.net AS live_net, d.net AS declared_net,
       CAST(d.net - l.net AS DECIMAL(19,2)) AS difference
FROM {NET_CHARGE} l JOIN {_DECLARED_NET} d USING (request_id) WHERE l.net <> d.net
"""


def charge_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Expected net charge of each billable request against what its line carries."""
    t = Tables(spark, folder)
    product = tax.fetch_charge_product(t.products)
    billable = t.distinct_where("requests", F.col("rental_line_id").isNotNull())
    expected = tax.with_net(billable, product, t.currencies).select(
        "request_id", "rental_line_id", F.col("net").alias("expected")
    )
    first = (
        t.rental_charges.filter(F.col("rental_line_id").isNotNull() & F.col("request_id").isNotNull())
        .groupBy(*billing.CHARGE_KEY)
        .agg(
            F.min_by("amount", "charge_id").alias("billed"),
            F.count(F.lit(1)).alias("n_charges"),
        )
    )
    out = expected.join(first, billing.CHARGE_KEY, "left")
    n = F.coalesce(F.col("n_charges"), F.lit(0))
    status = (
        F.when(n == 0, "missing")
        .when(F.col("billed").isNotNull() & (F.col("billed") == F.col("expected")), "match")
        .otherwise("mismatch")
    )
    return out.select("request_id", "rental_line_id", "expected", "billed", n.alias("n_charges"), status.alias("status"))


CHARGE_RECONCILIATION_SQL = f"""
WITH c AS (SELECT rental_line_id, request_id, arg_min(amount, charge_id) AS billed, count(*) AS n
           FROM rental_charges WHERE rental_line_id IS NOT NULL AND request_id IS NOT NULL GROUP BY ALL)
SELECT r.request_id, r.rental_line_id, n.net AS expected, c.billed, coalesce(c.n, 0) AS n_charges,
       CASE WHEN coalesce(c.n, 0) = 0 THEN 'missing' WHEN c.billed = n.net THEN 'match' ELSE 'mismatch' END AS status
FROM {DISTINCT_REQUESTS} r JOIN {NET_CHARGE} n USING (request_id)
LEFT JOIN c ON c.rental_line_id = r.rental_line_id AND c.request_id = r.request_id
WHERE r.rental_line_id IS NOT NULL
"""
