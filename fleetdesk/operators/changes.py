"""Partial updates of requests, replayed from the change table in call order.

A change names the fields it sets (``changed_fields``) and carries one value
column per settable field; only named fields change, and a named field with a
null value is cleared. One change may touch several requests. After each
change, a touched request left without a report number gets the next one
(backfill), and changes that name a billing field, or whose requests were
backfilled, re-bill their requests.

Per-request state is carried with the two-level scan of
:mod:`fleetdesk.operators.state`, so a request touched by a large share of
all changes does not end up in a single task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetdesk.functions import expressions as X
from fleetdesk.operators.ranking import consecutive_numbers
from fleetdesk.operators.state import carry_last, last_set
from fleetdesk.sources.schemas import PATCHABLE_FIELDS

# Naming any of these in an update re-bills the touched requests, even when
# the value does not change.
TRIGGER_FIELDS = ["charge_amount", "charge_currency_id", "report_number"]
# Fields whose changes are kept in the audit trail.
TRACKED_FIELDS = ["responsible_id", "supervisor_id", "workshop_id", "city_id", "charge_amount"]


def names(field: str) -> Column:
    """True when the change names ``field`` (exact, case-sensitive)."""
    return F.array_contains(F.col("changed_fields"), F.lit(field))


def names_trigger() -> Column:
    return F.arrays_overlap(F.col("changed_fields"), F.array(*[F.lit(f) for f in TRIGGER_FIELDS]))


def touched_ids(changes: DataFrame) -> DataFrame:
    """One row per change and distinct request id it names, with the change's
    values as ``v_<field>``."""
    return changes.select(
        "change_id",
        "ts",
        "changed_fields",
        *[F.col(f).alias(f"v_{f}") for f in PATCHABLE_FIELDS],
        F.explode(F.array_distinct("request_ids")).alias("request_id"),
    )


def touches(
    changes: DataFrame, requests: DataFrame, base_extra: tuple[str, ...] = (), first_touch: bool = False
) -> DataFrame:
    """``touched_ids`` of existing requests, with the request's base values as
    ``base_<field>``. Ids naming no request are ignored.

    ``first_touch`` adds the first change of each request. It is found before the
    base rows are joined, where a request that very many changes touch is reduced
    ahead of the shuffle."""
    exploded = touched_ids(changes)
    base = requests.select(
        "request_id", *[F.col(f).alias(f"base_{f}") for f in PATCHABLE_FIELDS], *base_extra
    )
    if first_touch:
        base = base.join(exploded.groupBy("request_id").agg(F.min("change_id").alias("first_touch")), "request_id")
    return exploded.join(base, "request_id")


def value_setter(field: str) -> Column:
    return F.when(names(field), F.struct(F.col(f"v_{field}").alias("v")))


def resolved(field: str, state_col: str) -> Column:
    """The value from a carried state struct, else the base value."""
    return F.when(F.col(state_col).isNotNull(), F.col(f"{state_col}.v")).otherwise(F.col(f"base_{field}"))


def backfill_events(pairs: DataFrame, next_number: int | Callable[[int], int] | None, tz: str) -> DataFrame:
    """(change_id, request_id, ts, report_number, counter) for every numbering
    event of the update backfill, counters in (change_id, request_id) order.
    ``pairs`` are touches with their ``first_touch``.

    After every touch a request holds a number (given or backfilled), so a
    request is numbered at a change exactly when the change sets its number
    to a missing value, or when it is the request's first touch, the change
    leaves the number alone and the base number is missing.
    """
    named = names("report_number")
    need = (named & X.unnumbered(F.col("v_report_number"))) | (
        ~named & (F.col("change_id") == F.col("first_touch")) & X.unnumbered(F.col("base_report_number"))
    )
    events = pairs.filter(need).select("change_id", "request_id", "ts")
    if next_number is None:
        return events.select(
            "change_id", "request_id", "ts", F.lit(X.PENDING_NUMBER).alias("report_number"),
            F.lit(None).cast("long").alias("counter"),
        )
    numbered = consecutive_numbers(events, ["change_id", "request_id"], "counter", start=next_number)
    return numbered.select(
        "change_id",
        "request_id",
        "ts",
        X.format_report_number(F.col("counter"), X.local_year(F.col("ts"), tz)).alias("report_number"),
        "counter",
    )


def with_backfill(pairs: DataFrame, events: DataFrame) -> DataFrame:
    """Attach the backfilled number of each pair as ``_backfill`` (or null)."""
    return pairs.join(
        events.select("change_id", "request_id", F.col("report_number").alias("_backfill")),
        ["change_id", "request_id"],
        "left",
    )


def effective_setters(fields: list[str]) -> dict[str, Column]:
    """Setters where a backfilled number overrides the change's own value."""
    setters = {f: value_setter(f) for f in fields}
    if "report_number" in setters:
        setters["report_number"] = F.when(
            F.col("_backfill").isNotNull(), F.struct(F.col("_backfill").alias("v"))
        ).otherwise(value_setter("report_number"))
    return setters


def request_patch(requests: DataFrame, changes: DataFrame) -> DataFrame:
    """Each request's eight settable values right after every change touching
    it (no number backfill)."""
    pairs = touches(changes, requests)
    states = carry_last(pairs, "request_id", "change_id", {f: value_setter(f) for f in PATCHABLE_FIELDS})
    return states.select(
        "change_id", "request_id", *[resolved(f, f"{f}_after").alias(f) for f in PATCHABLE_FIELDS]
    )


def apply_final(requests: DataFrame, pairs: DataFrame, setters: dict[str, Column]) -> DataFrame:
    """The request table with each field set to its last set value."""
    finals = last_set(pairs, "request_id", "change_id", setters)
    out = requests.join(finals, "request_id", "left")
    for f in setters:
        out = out.withColumn(f, F.when(F.col(f"{f}_last").isNotNull(), F.col(f"{f}_last.v")).otherwise(F.col(f)))
    return out.select(*requests.columns)


def snapshot_as_of(requests: DataFrame, changes: DataFrame, instant: dt.datetime) -> DataFrame:
    """Requests as of ``instant``: changes time-stamped before it applied in
    call order, without number backfill."""
    before = changes.filter(F.col("ts") < X.instant(instant))
    return apply_final(requests, touched_ids(before), {f: value_setter(f) for f in PATCHABLE_FIELDS})


def update_batch(
    requests: DataFrame, changes: DataFrame, next_number: int | Callable[[int], int] | None, tz: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply all changes with number backfill.

    Returns (new request table, backfill events, touched pairs with their
    backfilled numbers)."""
    pairs = touches(changes, requests, first_touch=True)
    events = backfill_events(pairs, next_number, tz)
    marked = with_backfill(pairs, events)
    new = apply_final(requests, marked, effective_setters(PATCHABLE_FIELDS))
    return new, events, marked


def sync_triggers(marked: DataFrame) -> DataFrame:
    """(change_id, request_id, backfilled) for every pair that re-bills.

    A pair re-bills when its change names a billing field, or when any
    request of the same change was backfilled; ``backfilled`` marks pairs
    re-billed only for the latter reason. The per-change flag is a grouped
    aggregate joined back, which adaptive execution splits when one change
    touches very many requests."""
    per_change = marked.groupBy("change_id").agg(F.bool_or(F.col("_backfill").isNotNull()).alias("_change_backfilled"))
    named = names_trigger()
    return (
        marked.join(per_change, "change_id")
        .filter(named | F.col("_change_backfilled"))
        .withColumn("backfilled", ~named)
    )


def field_change_log(requests: DataFrame, changes: DataFrame) -> DataFrame:
    """(request_id, change_id, field, old_value, new_value) for every real
    change of a tracked field, values as text."""
    return change_log_of(touches(changes, requests))


def change_log_of(pairs: DataFrame) -> DataFrame:
    """The tracked-field log of already exploded touches (see ``touches``)."""
    states = carry_last(pairs, "request_id", "change_id", {f: value_setter(f) for f in TRACKED_FIELDS})
    return change_log_from_states(states)


def change_log_from_states(states: DataFrame) -> DataFrame:
    """The tracked-field log from carried states holding ``<field>_before``
    and ``<field>_after`` for every tracked field."""
    entries = []
    for f in TRACKED_FIELDS:
        old = resolved(f, f"{f}_before")
        new = resolved(f, f"{f}_after")
        as_text = X.money_text if f == "charge_amount" else (lambda c: c.cast("string"))
        entries.append(
            F.struct(
                F.lit(f).alias("field"),
                as_text(old).alias("old_value"),
                as_text(new).alias("new_value"),
                (~old.eqNullSafe(new)).alias("changed"),
            )
        )
    return (
        states.select("request_id", "change_id", F.explode(F.array(*entries)).alias("e"))
        .filter(F.col("e.changed"))
        .select("request_id", "change_id", "e.field", "e.old_value", "e.new_value")
    )


def ingest_changes(changes: DataFrame) -> DataFrame:
    """(change_id, ts, n_requests, fields, valid) per distinct change. A change
    with no request or no field is invalid."""
    return changes.select(
        "change_id",
        "ts",
        F.size(F.array_distinct("request_ids")).cast("int").alias("n_requests"),
        F.array_sort(F.array_distinct("changed_fields")).alias("fields"),
        ((F.size("request_ids") > 0) & (F.size("changed_fields") > 0)).alias("valid"),
    )


def prior_running_max(df: DataFrame, order: str, value: str, out: str, chunk: int = 1 << 14) -> DataFrame:
    """Add ``out``: the max of ``value`` over rows with a smaller ``order``.

    A two-level scan: a running max inside each chunk of the order column, plus
    the max of all earlier chunks from a per-chunk summary (one row per chunk),
    so no window runs over the whole table in one task."""
    ck = df.withColumn("_chunk", F.floor(F.col(order) / F.lit(chunk)))
    inside = Window.partitionBy("_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ck = ck.withColumn("_in", F.max(value).over(inside))
    per_chunk = ck.groupBy("_chunk").agg(F.max(value).alias("_chunk_max"))
    earlier = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_chunk.select("_chunk", F.max("_chunk_max").over(earlier).alias("_carry"))
    return ck.join(carried, "_chunk").withColumn(out, F.greatest("_in", "_carry")).drop("_chunk", "_in", "_carry")


def late_changes(changes: DataFrame) -> DataFrame:
    """Changes time-stamped strictly before some change earlier in call order."""
    withmax = prior_running_max(changes.select("change_id", "ts"), "change_id", "ts", "prior_max_ts")
    return withmax.filter(F.col("ts") < F.col("prior_max_ts")).select(
        "change_id",
        "ts",
        "prior_max_ts",
        F.floor(F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("prior_max_ts")) / 1000000)
        .cast("long")
        .alias("lateness_seconds"),
    )


def hour_start(ts: Column) -> Column:
    return F.date_trunc("hour", ts).cast("timestamp_ntz")


def changes_per_hour(changes: DataFrame) -> DataFrame:
    """Per hour of ts: changes, request touches and billing-field changes."""
    return changes.groupBy(hour_start(F.col("ts")).alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.sum(F.size(F.array_distinct("request_ids"))).cast("long").alias("n_touches"),
        F.sum(names_trigger().cast("int")).cast("long").alias("n_billing"),
    )


def change_field_frequency(changes: DataFrame) -> DataFrame:
    """Per field name: the changes naming it and the requests they touch."""
    return (
        changes.select(
            F.explode(F.array_distinct("changed_fields")).alias("field"),
            F.size(F.array_distinct("request_ids")).alias("_n"),
        )
        .groupBy("field")
        .agg(F.count(F.lit(1)).alias("n_changes"), F.sum("_n").cast("long").alias("n_requests"))
    )
