"""The audit trail of tracked request fields, appended as changes arrive.

The stream keeps the requests' current values by key. Each micro-batch is logged like the batch
job logs all changes, from the values that the batch before it left, so a request with very many
changes is split here too. The log's new rows and the new values count together, once the batch
is committed. The stream remembers the ids of the changes it has seen: a redelivered change adds
nothing, and a late one is applied when it arrives.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetdesk.operators import changes as C
from fleetdesk.sources.keyed import BUCKETS, Commit, KeyedTables
from fleetdesk.sources.tables import stager
from fleetdesk.streaming.batches import REQUEST_STATE, keyed_stream

LOG_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("change_id", T.LongType()),
        T.StructField("field", T.StringType()),
        T.StructField("old_value", T.StringType()),
        T.StructField("new_value", T.StringType()),
    ]
)
STATE = {"requests": ("request_id", REQUEST_STATE), "audit_log": ("request_id", LOG_SCHEMA)}


def audit_log_stream(
    changes: DataFrame, requests: DataFrame, root: str, available_now: bool = True, buckets: int = BUCKETS
) -> StreamingQuery:
    """Start appending tracked field changes to the audit log under ``root``. ``requests`` are
    the starting values, read only on the first start."""
    store = KeyedTables(changes.sparkSession, f"{root}/state", STATE, buckets)
    if store.latest() is None:
        start = Commit(-1, {})
        store.replace(start, "requests", requests)
        store.publish(start)

    def apply(before: Commit, after: Commit, batch: DataFrame) -> None:
        stage = stager(f"{root}/staged/{after.batch_id:012d}-{uuid.uuid4().hex[:12]}")
        arrived = stage(batch, "arrived")
        touched = C.touched_ids(arrived)
        of_batch = store.buckets_of(touched.select("request_id"))
        current = store.read(before, "requests", of_batch)
        store.append(after, "audit_log", C.field_change_log(current, arrived))
        setters = {f: C.value_setter(f) for f in C.TRACKED_FIELDS}
        store.replace(after, "requests", C.apply_final(current, touched, setters), of_batch)

    return keyed_stream(changes.dropDuplicates(["change_id"]), store, root, apply, available_now)


def audit_log(spark: SparkSession, root: str) -> DataFrame:
    """The log as of the last committed batch of the stream under ``root``."""
    return KeyedTables(spark, f"{root}/state", STATE).read_appended("audit_log")
