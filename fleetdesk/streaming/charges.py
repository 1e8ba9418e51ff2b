"""Keeping requests, their charges and rental lines current as changes arrive.

Each micro-batch applies its changes exactly as the batch update job does: patch, backfill
numbers, re-bill triggered requests, upsert their charges and set line currencies. The log of
calls also creates requests; they start in the stream, without a table behind them.

State is three tables kept by key (:mod:`fleetdesk.sources.keyed`), charges with their
request, and the shared number sequence. A batch reads and writes only the buckets that its
requests and lines fall into, and one published file makes all of it count at once. A retried
batch starts from the same state and gets the same numbers, and a batch already published is
skipped. The stream remembers the ids it has seen, so a redelivered row is applied once and a
late one when it arrives.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetdesk.operators import sync
from fleetdesk.operators.calls import calls_as_changes
from fleetdesk.sources import schemas
from fleetdesk.sources.keyed import BUCKETS, Commit, KeyedTables
from fleetdesk.sources.sequence import NumberSequence
from fleetdesk.sources.tables import stager
from fleetdesk.streaming.batches import REQUEST_STATE, keyed_stream

STATE = {
    "requests": ("request_id", REQUEST_STATE),
    "rental_charges": ("request_id", schemas.TABLES["rental_charges"][0]),
    "rental_lines": ("rental_line_id", schemas.TABLES["rental_lines"][0]),
}


def _start(store: KeyedTables, initial: dict[str, DataFrame]) -> None:
    """Lay out the starting tables, unless an earlier run of the stream has."""
    if store.latest() is None:
        commit = Commit(-1, {})
        for name, table in initial.items():
            store.replace(commit, name, table)
        last = store.read(commit, "rental_charges").agg(F.max("charge_id")).first()[0]
        commit.values["next_charge_id"] = (last or 0) + 1
        store.publish(commit)


def _sync_stream(
    source: DataFrame,
    key: str,
    changes_of: Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]],
    ids_of: Callable[[DataFrame], DataFrame],
    initial: dict[str, DataFrame],
    product: Row | None,
    currencies: DataFrame,
    root: str,
    numbers: NumberSequence | None,
    tz: str,
    available_now: bool,
    buckets: int,
) -> StreamingQuery:
    store = KeyedTables(source.sparkSession, f"{root}/state", STATE, buckets)
    _start(store, initial)

    def apply(before: Commit, after: Commit, batch: DataFrame) -> None:
        stage = stager(f"{root}/staged/{after.batch_id:012d}-{uuid.uuid4().hex[:12]}")
        fresh = stage(batch, "arrived")
        ids = ids_of(fresh).distinct()
        by_request = store.buckets_of(ids)
        requests, changes = changes_of(store.read(before, "requests", by_request), fresh)
        billed = requests.join(ids, "request_id", "left_semi").select("rental_line_id")
        by_line = store.buckets_of(billed.union(fresh.select("rental_line_id")))
        result = sync.apply_updates(
            requests,
            changes,
            store.read(before, "rental_charges", by_request),
            store.read(before, "rental_lines", by_line),
            product,
            currencies,
            numbers.for_run(f"{root} batch {after.batch_id}") if numbers else None,
            tz,
            stage=stage,
            next_charge_id=before.values["next_charge_id"],
        )
        store.replace(after, "requests", result.requests, by_request)
        store.replace(after, "rental_charges", result.charges, by_request)
        store.replace(after, "rental_lines", result.rental_lines, by_line)
        last = store.read(after, "rental_charges", by_request).agg(F.max("charge_id")).first()[0]
        after.values["next_charge_id"] = max(before.values["next_charge_id"], (last or 0) + 1)

    return keyed_stream(source.dropDuplicates([key]), store, root, apply, available_now)


def charge_sync_stream(
    changes: DataFrame,
    initial: dict[str, DataFrame],
    product: Row | None,
    currencies: DataFrame,
    root: str,
    numbers: NumberSequence | None,
    tz: str,
    available_now: bool = True,
    buckets: int = BUCKETS,
) -> StreamingQuery:
    """Start the charge sync. ``initial`` holds the starting ``requests``, ``rental_charges`` and
    ``rental_lines``, read only on the first start under ``root``."""

    def ids_of(arrived: DataFrame) -> DataFrame:
        return arrived.select(F.explode("request_ids").alias("request_id"))

    return _sync_stream(
        changes, "change_id", lambda requests, arrived: (requests, arrived), ids_of,
        initial, product, currencies, root, numbers, tz, available_now, buckets,
    )


def request_intake_stream(
    calls: DataFrame,
    rental_lines: DataFrame,
    product: Row | None,
    currencies: DataFrame,
    root: str,
    numbers: NumberSequence | None,
    tz: str,
    available_now: bool = True,
    buckets: int = BUCKETS,
) -> StreamingQuery:
    """Start the intake of requests from the log of calls. Requests and charges begin empty."""
    spark = calls.sparkSession
    initial = {name: spark.createDataFrame([], schema) for name, (_, schema) in STATE.items()} | {"rental_lines": rental_lines}
    return _sync_stream(
        calls, "call_id", lambda requests, arrived: calls_as_changes(arrived, requests), lambda a: a.select("request_id"),
        initial, product, currencies, root, numbers, tz, available_now, buckets,
    )


def current_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A state table as of the last published batch of the stream under ``root``."""
    store = KeyedTables(spark, f"{root}/state", STATE)
    return store.read(store.latest(), name)


def billed_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every request with its report number and each of its charges; one row with nulls for a
    request that has none."""
    requests = current_table(spark, root, "requests").select("request_id", "report_number")
    charges = current_table(spark, root, "rental_charges")
    return requests.join(charges, "request_id", "left").select(
        "request_id", "rental_line_id", "report_number", "charge_date", "amount", "description"
    )
