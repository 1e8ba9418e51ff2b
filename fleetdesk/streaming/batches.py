"""Streams whose state is tables kept by key, committed together with each micro-batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetdesk.sources import schemas
from fleetdesk.sources.keyed import Commit, KeyedTables

#: What the state keeps of a request: what changes can set, and what billing needs.
REQUEST_STATE = T.StructType(
    [f for f in schemas.REQUESTS.fields if f.name in {"request_id", "company_id", *schemas.PATCHABLE_FIELDS}]
)


def keyed_stream(
    source: DataFrame,
    store: KeyedTables,
    root: str,
    apply: Callable[[Commit, Commit, DataFrame], None],
    available_now: bool,
) -> StreamingQuery:
    """Start a stream that calls ``apply(before, after, batch)`` for each micro-batch. It reads
    the state as of ``before`` and notes what it writes in ``after``, which is published once it
    returns. A repeated batch starts from the same state; one already published is skipped."""

    def process(batch: DataFrame, batch_id: int) -> None:
        before = store.latest()
        if batch_id > before.batch_id:
            after = Commit(batch_id, dict(before.versions), dict(before.values))
            apply(before, after, batch)
            store.publish(after)

    writer = source.writeStream.option("checkpointLocation", f"{root}/checkpoint").foreachBatch(process)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
