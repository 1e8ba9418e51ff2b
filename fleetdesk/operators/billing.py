"""Damage charges on rental lines: the rows to bill, and their upsert.

A request with a rental line carries one damage charge on that line, keyed by
(rental_line_id, request_id). Syncing updates the first existing charge of
the key (lowest charge_id) or inserts a new one; it never deletes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fleetdesk.functions import expressions as X
from fleetdesk.operators import tax
from fleetdesk.operators.ranking import consecutive_numbers

CHARGE_KEY = ["rental_line_id", "request_id"]
CHARGE_COLUMNS = [
    "charge_id",
    "rental_line_id",
    "request_id",
    "charge_date",
    "product_id",
    "quantity",
    "amount",
    "description",
]
# Columns a sync writes on a charge.
SYNCED_COLUMNS = ["charge_date", "product_id", "quantity", "amount", "description"]


def as_of_literal(as_of: dt.datetime):
    return X.instant(as_of)


def billable(requests: DataFrame) -> DataFrame:
    """Requests that carry a damage charge: those with a rental line."""
    return requests.filter(F.col("rental_line_id").isNotNull())


def ensure_product_for(requests: DataFrame, product: Row | None) -> None:
    """Fail when some request has a rental line and no charge product exists."""
    if product is None and not billable(requests).isEmpty():
        tax.require_charge_product(product)


def charge_rows_at(
    states: DataFrame,
    product: Row | None,
    currencies: DataFrame,
    charge_date,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Charge rows for request states with a rental line. ``charge_date`` is
    a Column (the local date of the sync). ``extra`` columns are carried."""
    rows = tax.with_net(billable(states), product, currencies)
    return rows.select(
        "rental_line_id",
        "request_id",
        charge_date.alias("charge_date"),
        F.lit(product.product_id if product is not None else None).cast("long").alias("product_id"),
        F.lit(1.0).alias("quantity"),
        F.col("net").cast("decimal(18,2)").alias("amount"),
        X.strip_text("report_number").alias("description"),
        *extra,
    )


def charge_rows(
    requests: DataFrame,
    product: Row | None,
    currencies: DataFrame,
    as_of: dt.datetime,
    tz: str,
) -> DataFrame:
    """The damage charge each request with a rental line should carry: net of
    tax, dated today in ``tz``, described by its stripped report number.
    Raises when such a request exists and no charge product does."""
    ensure_product_for(requests, product)
    return charge_rows_at(requests, product, currencies, X.local_date(as_of_literal(as_of), tz))


def existing_charge(charges: DataFrame) -> DataFrame:
    """Per (rental_line_id, request_id): the charge a sync updates (lowest id)
    and the number of charges with that key. Null keys never match."""
    return (
        charges.filter(F.col("rental_line_id").isNotNull() & F.col("request_id").isNotNull())
        .groupBy(*CHARGE_KEY)
        .agg(F.min("charge_id").alias("charge_id"), F.count(F.lit(1)).alias("n_charges"))
    )


def charge_upsert(
    charges: DataFrame,
    rows: DataFrame,
    insert_order: Sequence[str] = ("request_id",),
    next_id: int | None = None,
) -> DataFrame:
    """Upsert ``rows`` (one per key) into ``charges``.

    A key with existing charges updates only its lowest charge_id; other
    charges are untouched. New keys get ids after the largest existing one,
    in ``insert_order``; ``next_id`` says where they start if ``charges`` isn't the
    whole table. Applying the same rows again changes nothing.
    """
    targets = existing_charge(charges).select(*CHARGE_KEY, F.col("charge_id").alias("_target"))
    matched = rows.join(targets, CHARGE_KEY, "left")
    updates = matched.filter(F.col("_target").isNotNull()).select(
        F.col("_target").alias("charge_id"), *[F.col(c).alias(f"_new_{c}") for c in SYNCED_COLUMNS]
    )
    kept = charges.join(updates, "charge_id", "left")
    hit = F.col("_new_quantity").isNotNull()
    updated = kept.select(
        "charge_id",
        "rental_line_id",
        "request_id",
        *[F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in SYNCED_COLUMNS],
    )
    fresh = matched.filter(F.col("_target").isNull()).drop("_target")
    # The largest existing id, as a scalar subquery evaluated inside the job.
    start = next_id or charges.select(F.coalesce(F.max("charge_id"), F.lit(0)) + 1).scalar()
    inserted = consecutive_numbers(fresh, list(insert_order), "charge_id", start=start)
    return updated.select(*CHARGE_COLUMNS).unionByName(inserted.select(*CHARGE_COLUMNS))


def rental_currency_update(rental_lines: DataFrame, synced: DataFrame, order: str = "request_id") -> DataFrame:
    """Set each line's service currency to that of its last synced request (by
    ``order``) with a currency; lines without one keep their value."""
    winners = (
        billable(synced)
        .filter(F.col("currency_id").isNotNull())
        .groupBy("rental_line_id")
        .agg(F.max_by("currency_id", F.col(order)).alias("_currency"))
    )
    return (
        rental_lines.join(winners, "rental_line_id", "left")
        .withColumn("service_currency_id", F.coalesce("_currency", "service_currency_id"))
        .select(*rental_lines.columns)
    )
