"""Continuous intake of the change stream and of photo evidence.

Both streams may redeliver a row; deduplication state is kept by the stream
(keyed by change or evidence id) and checkpointed, so a restart neither loses
nor repeats a row. Nothing is dropped for arriving late. Valid rows and
quarantined rows go to two tables through file sinks, whose commit log makes
each micro-batch appear exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetdesk.operators import changes as C, evidence as E


def _sink(df: DataFrame, path: str, checkpoint: str, name: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(path)


def change_ingest_streams(
    changes: DataFrame, out: str, checkpoint: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Start the change intake: valid changes to ``out/changes``, changes with
    no request or no field to ``out/changes_quarantine``."""
    rows = C.ingest_changes(changes.dropDuplicates(["change_id"]))
    return [
        _sink(rows.filter(F.col("valid")), f"{out}/changes", f"{checkpoint}/changes", "change_intake", available_now),
        _sink(
            rows.filter(~F.col("valid")),
            f"{out}/changes_quarantine",
            f"{checkpoint}/changes_quarantine",
            "change_quarantine",
            available_now,
        ),
    ]


def evidence_intake_streams(
    evidence: DataFrame, requests: DataFrame, out: str, checkpoint: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Start the photo intake against the static request table: rows whose
    request exists to ``out/evidence``, orphans to ``out/evidence_quarantine``."""
    rows = E.evidence_intake(evidence.dropDuplicates(["evidence_id"]), requests)
    cols = ["evidence_id", "request_id", "sequence", "name", "description", "image", "create_ts"]
    return [
        _sink(
            rows.filter(F.col("is_valid")).select(*cols),
            f"{out}/evidence",
            f"{checkpoint}/evidence",
            "evidence_intake",
            available_now,
        ),
        _sink(
            rows.filter(~F.col("is_valid")).select(*cols),
            f"{out}/evidence_quarantine",
            f"{checkpoint}/evidence_quarantine",
            "evidence_quarantine",
            available_now,
        ),
    ]


def await_all(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
