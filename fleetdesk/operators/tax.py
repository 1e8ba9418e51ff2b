"""The damage charge product, its taxes, and removing tax from amounts.

The charge product is one row, fetched once as an explicit action (it is also
the guard that billing needs a product). Its tax list then enters the plan as
literal expressions, so removing tax from millions of requests is a map-only
projection: no join, no shuffle, nothing that grows with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetdesk.functions import expressions as X
from fleetdesk.sources import schemas

# Exact name of the product billed for damage and wear (NFC text).
CHARGE_PRODUCT_NAME = "Cargo por Daños y Desgaste"
CHARGE_PRODUCT_TYPE = "service"
# Company assumed by the declared-flag tax computation when a request has none.
DEFAULT_COMPANY = 1

class MissingChargeProduct(RuntimeError):
    """Billing needs the damage charge product and none qualifies."""


def charge_product(products: DataFrame) -> DataFrame:
    """The saleable service named exactly like the damage charge, lowest id
    first; empty when none qualifies."""
    return (
        products.filter(
            (F.col("name") == F.lit(CHARGE_PRODUCT_NAME))
            & (F.col("detailed_type") == F.lit(CHARGE_PRODUCT_TYPE))
            & (F.col("sale_ok") == F.lit(True))
        )
        .orderBy("product_id")
        .limit(1)
    )


def fetch_charge_product(products: DataFrame) -> Row | None:
    """The charge product row (product_id, name, taxes) or None. One row at most."""
    rows = charge_product(products).select("product_id", "name", "taxes").take(1)
    return rows[0] if rows else None


def require_charge_product(product: Row | None) -> Row:
    if product is None:
        raise MissingChargeProduct(
            f"no saleable service product named {CHARGE_PRODUCT_NAME!r}; requests with a rental line cannot be billed"
        )
    return product


def taxes_literal(product: Row | None) -> Column:
    """The product's distinct sale taxes as a literal array column."""
    seen: dict[int, Row] = {}
    for tax in (product.taxes if product is not None and product.taxes else []):
        if tax is not None and tax.tax_id is not None and tax.tax_id not in seen:
            seen[tax.tax_id] = tax
    if not seen:
        return F.lit(None).cast(T.ArrayType(schemas.PRODUCT_TAX)).alias("taxes")
    return F.array(
        *[
            F.struct(
                F.lit(t.tax_id).cast("long").alias("tax_id"),
                F.lit(t.company_id).cast("long").alias("company_id"),
                F.lit(t.rate_pct).cast("decimal(7,4)").alias("rate_pct"),
                F.lit(t.price_included).cast("boolean").alias("price_included"),
            )
            for t in seen.values()
        ]
    )


def taxes_for_company(taxes: Column, company: Column) -> Column:
    """Taxes that belong to no company or to ``company``; a null company gets
    only the shared ones. A null list stays null."""
    return F.filter(taxes, lambda t: t["company_id"].isNull() | (t["company_id"] == company))


def included_rate_sum(taxes: Column) -> Column:
    """Sum of rates treating every tax as included; null when there is none."""
    return F.when(
        F.size(F.coalesce(taxes, F.array())) > 0,
        F.aggregate(taxes, F.lit(0).cast("decimal(12,4)"), lambda acc, t: (acc + t["rate_pct"]).cast("decimal(12,4)")),
    )


def with_currency_places(df: DataFrame, currencies: DataFrame, currency_col: Column) -> DataFrame:
    """Join the rounding places of ``currency_col``'s currency as ``_places``.

    The currency table is small; the planner broadcasts it from its measured
    size, and adaptive execution re-checks that at run time."""
    cur = currencies.select(F.col("currency_id").alias("_cur_id"), F.col("decimal_places").alias("_places"))
    return df.join(cur, currency_col == F.col("_cur_id"), "left").drop("_cur_id")


def with_net(
    df: DataFrame,
    product: Row | None,
    currencies: DataFrame,
    amount: str = "charge_amount",
    company: str = "company_id",
    currency: str = "currency_id",
) -> DataFrame:
    """Add ``gross`` (the amount, null as 0.00) and ``net`` (the amount without
    the charge product's taxes for the company, every tax treated as included)."""
    taxes = taxes_for_company(taxes_literal(product), F.col(company))
    out = df.withColumn("gross", F.coalesce(F.col(amount), F.lit(0).cast("decimal(18,2)")))
    out = out.withColumn("_rate_sum", included_rate_sum(taxes))
    out = with_currency_places(out, currencies, F.col(currency))
    out = out.withColumn("net", X.remove_included_tax(F.col("gross"), F.col("_rate_sum"), F.col("_places")))
    return out.drop("_rate_sum", "_places")


def net_charge(requests: DataFrame, product: Row | None, currencies: DataFrame) -> DataFrame:
    """(request_id, gross, net): the damage amount without tax, every
    applicable tax of the charge product treated as included."""
    return with_net(requests, product, currencies).select("request_id", "gross", "net")


def company_taxes(products: DataFrame, requests: DataFrame) -> DataFrame:
    """Per product and distinct request company (null included), the product's
    taxes shared or owned by that company; a tax listed twice appears once."""
    taxes = products.select("product_id", F.explode("taxes").alias("t")).select(
        "product_id",
        F.col("t.tax_id").alias("tax_id"),
        F.col("t.company_id").alias("tax_company_id"),
        F.col("t.rate_pct").alias("rate_pct"),
        F.col("t.price_included").alias("price_included"),
    )
    taxes = taxes.filter(F.col("tax_id").isNotNull()).dropDuplicates(["product_id", "tax_id"])
    companies = requests.select("company_id").distinct()
    # A shared tax applies to every company: that part of the output is itself shared taxes
    # by companies, both dimension sized. An owned tax meets its company alone.
    shared = taxes.filter("tax_company_id IS NULL").crossJoin(companies)
    owned = taxes.join(companies, F.col("tax_company_id") == F.col("company_id"))
    return shared.unionByName(owned).select("product_id", "company_id", "tax_id", "rate_pct", "price_included")


def _tax_catalog(products: DataFrame) -> DataFrame:
    """Every tax listed by any product: its rate and included flag."""
    return (
        products.select(F.explode("taxes").alias("t"))
        .select(
            F.col("t.tax_id").alias("tax_id"),
            F.col("t.rate_pct").alias("rate_pct"),
            F.col("t.price_included").alias("price_included"),
        )
        .filter(F.col("tax_id").isNotNull())
        .groupBy("tax_id")
        .agg(F.first("rate_pct", ignorenulls=True).alias("rate_pct"), F.bool_or("price_included").alias("price_included"))
    )


def mapped_tax_ids(taxes: Column, rules: Column) -> Column:
    """Apply fiscal position rules to a tax list: a tax that is the source of
    some rule becomes the non-null targets of all its rules; others stay."""
    tax_ids = F.transform(taxes, lambda t: t["tax_id"])

    def replace(tax_id: Column) -> Column:
        matching = F.filter(rules, lambda r: r["src_tax_id"] == tax_id)
        targets = F.transform(F.filter(matching, lambda r: r["dst_tax_id"].isNotNull()), lambda r: r["dst_tax_id"])
        return F.when(F.size(matching) > 0, targets).otherwise(F.array(tax_id))

    has_rules = F.size(F.coalesce(rules, F.array())) > 0
    return F.array_distinct(F.when(has_rules, F.flatten(F.transform(tax_ids, replace))).otherwise(tax_ids))


def _mapped_taxes(
    requests: DataFrame, partners: DataFrame, product: Row | None, carry: tuple[Column, ...] = ()
) -> DataFrame:
    """(request_id, *carry, _tax_ids): each request's tax ids after its fiscal
    position, with the ``carry`` columns of the request alongside."""
    company = F.coalesce(F.col("company_id"), F.lit(DEFAULT_COMPANY))
    rules = partners.select(F.col("partner_id").alias("_partner"), F.col("fiscal_tax_map").alias("_rules"))
    df = requests.select("request_id", "partner_id", company.alias("_company"), *carry)
    df = df.join(rules, F.col("partner_id") == F.col("_partner"), "left")
    taxes = taxes_for_company(taxes_literal(product), F.col("_company"))
    kept = [c for c in df.columns if c not in ("partner_id", "_company", "_partner", "_rules")]
    return df.select(*kept, mapped_tax_ids(F.coalesce(taxes, F.array()), F.col("_rules")).alias("_tax_ids"))


def fiscal_tax_map(requests: DataFrame, partners: DataFrame, product: Row | None) -> DataFrame:
    """(request_id, tax_id): the charge product's taxes for the request's
    company (default company when unset) after its partner's fiscal position."""
    return _mapped_taxes(requests, partners, product).select("request_id", F.explode("_tax_ids").alias("tax_id"))


def net_amount_declared(
    requests: DataFrame,
    partners: DataFrame,
    products: DataFrame,
    product: Row | None,
    currencies: DataFrame,
) -> DataFrame:
    """(request_id, gross, net) honouring each tax's own included flag, the
    partner's fiscal position, and the company and currency fallbacks."""
    carry = (
        F.coalesce(F.col("charge_amount"), F.lit(0).cast("decimal(18,2)")).alias("gross"),
        F.coalesce(F.col("currency_id"), F.col("company_currency_id")).alias("_currency"),
    )
    df = _mapped_taxes(requests, partners, product, carry)
    # Few distinct tax lists serve all requests: the included rates are summed
    # per list and joined back.
    listed = df.select("_tax_ids").distinct().select("_tax_ids", F.explode("_tax_ids").alias("tax_id"))
    sums = (
        listed.join(_tax_catalog(products), "tax_id")
        .groupBy("_tax_ids")
        .agg(F.sum(F.when(F.col("price_included"), F.col("rate_pct")).otherwise(F.lit(0))).cast("decimal(12,4)").alias("_inc"))
    )
    df = df.join(sums, "_tax_ids", "left").drop("_tax_ids")
    df = with_currency_places(df, currencies, F.col("_currency"))
    return df.select(
        "request_id",
        "gross",
        X.remove_included_tax(F.col("gross"), F.col("_inc"), F.col("_places")).alias("net"),
    )
