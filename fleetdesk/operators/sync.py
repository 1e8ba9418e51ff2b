"""Replaying the billing effect of request updates.

Billing from a request's final state would be wrong: a later change that
names no billing field must not move the charge. So each triggering change is
billed from the request's state right after it (backfilled numbers included),
charges are dated in the desk's time zone on the change's own instant, and the
upsert of each (rental line, request) key keeps its last billed values. New
keys get charge ids in the order of their first sync.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fleetdesk.functions import expressions as X
from fleetdesk.operators import billing, changes as C, tax
from fleetdesk.operators.state import carry_last
from fleetdesk.sources.schemas import PATCHABLE_FIELDS

BILLING_FIELDS = ["charge_amount", "currency_id", "rental_line_id", "report_number"]


@dataclass
class UpdateResult:
    """Everything an update batch changes."""

    requests: DataFrame  # the new request table
    charges: DataFrame  # the rental charges table after re-billing
    rental_lines: DataFrame  # rental lines with updated service currencies
    backfill: DataFrame  # (change_id, request_id, ts, report_number, counter)
    triggered: DataFrame  # billed request states, one row per triggering pair
    touched: DataFrame  # every (change, request) pair with base values and backfill
    audit: DataFrame  # tracked field changes: (request_id, change_id, field, old_value, new_value)


def carried_states(marked: DataFrame) -> DataFrame:
    """Each touched pair with the billing fields (backfilled numbers included)
    and the tracked fields before and after its change, in one scan."""
    fields = list(dict.fromkeys(BILLING_FIELDS + C.TRACKED_FIELDS))
    return carry_last(marked, "request_id", "change_id", C.effective_setters(fields))


def triggered_states(states: DataFrame) -> DataFrame:
    """Billing-relevant state of every triggering (change, request) pair,
    from carried states (see ``carried_states``)."""
    trig = C.sync_triggers(states)
    return trig.select(
        "change_id",
        "request_id",
        "ts",
        "company_id",
        *[C.resolved(f, f"{f}_after").alias(f) for f in BILLING_FIELDS],
    )


def replay_charge_rows(triggered: DataFrame, product: Row | None, currencies: DataFrame, tz: str) -> DataFrame:
    """One charge row per billed key: the values of its last sync, and the
    change of its first sync (which orders inserts)."""
    rows = billing.charge_rows_at(
        triggered, product, currencies, X.local_date(F.col("ts"), tz), extra=["change_id"]
    )
    last = F.max_by(F.struct(*billing.SYNCED_COLUMNS), "change_id")
    return (
        rows.groupBy(*billing.CHARGE_KEY)
        .agg(last.alias("_last"), F.min("change_id").alias("_first_change"))
        .select(*billing.CHARGE_KEY, *[F.col(f"_last.{c}").alias(c) for c in billing.SYNCED_COLUMNS], "_first_change")
    )


def replay_line_currencies(rental_lines: DataFrame, triggered: DataFrame) -> DataFrame:
    """Each line takes the currency of its last billed request state."""
    winners = (
        billing.billable(triggered)
        .filter(F.col("currency_id").isNotNull())
        .groupBy("rental_line_id")
        .agg(F.max_by("currency_id", F.struct("change_id", "request_id")).alias("_currency"))
    )
    return (
        rental_lines.join(winners, "rental_line_id", "left")
        .withColumn("service_currency_id", F.coalesce("_currency", "service_currency_id"))
        .select(*rental_lines.columns)
    )


def _unstaged(df: DataFrame, name: str) -> DataFrame:
    return df


def apply_updates(
    requests: DataFrame,
    changes: DataFrame,
    charges: DataFrame,
    rental_lines: DataFrame,
    product: Row | None,
    currencies: DataFrame,
    next_number: int | Callable[[int], int] | None,
    tz: str,
    stage: Callable[[DataFrame, str], DataFrame] = _unstaged,
    next_charge_id: int | None = None,
) -> UpdateResult:
    """Apply a batch of changes in call order: patch, backfill numbers,
    re-bill triggered requests and set line currencies.

    ``stage(df, name)`` may write an intermediate table and return it read
    back; the touched pairs and billed states feed several outputs, so
    staging them cuts the lineage and computes them once. The tables may be just the
    parts that hold the touched requests and lines; then ``next_charge_id`` says where
    new charge ids start."""
    pairs = C.touches(changes, requests, base_extra=("company_id",), first_touch=True)
    events = stage(C.backfill_events(pairs, next_number, tz), "backfill")
    marked = stage(C.with_backfill(pairs, events), "touched")
    new_requests = C.apply_final(requests, marked, C.effective_setters(PATCHABLE_FIELDS))
    states = stage(carried_states(marked), "states")
    triggered = triggered_states(states)
    if product is None and not billing.billable(triggered).isEmpty():
        tax.require_charge_product(product)
    rows = replay_charge_rows(triggered, product, currencies, tz)
    new_charges = billing.charge_upsert(charges, rows, insert_order=("_first_change", "request_id"), next_id=next_charge_id)
    new_lines = replay_line_currencies(rental_lines, triggered)
    audit = C.change_log_from_states(states)
    return UpdateResult(new_requests, new_charges, new_lines, events, triggered, marked, audit)
