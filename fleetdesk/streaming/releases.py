"""Photos that arrive before their request: held back, and accepted once it appears.

Photos and requests come as one stream, in any order. Waiting photos and the requests seen so
far are kept by request. A micro-batch looks only at the requests it names: their waiting photos
and the new ones are matched by id, and the images of those that found their request are written
to the evidence table. All of it counts once the batch is committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetdesk.operators import evidence as E
from fleetdesk.sources import schemas
from fleetdesk.sources.keyed import BUCKETS, KEYLESS, Commit, KeyedTables
from fleetdesk.streaming.batches import keyed_stream

ACCEPTED = [T.StructField("accepted_ts", T.TimestampNTZType()), T.StructField("waited_seconds", T.LongType())]
SEEN = T.StructType([T.StructField("request_id", T.LongType()), T.StructField("request_ts", T.TimestampNTZType())])
STATE = {
    "requests": ("request_id", SEEN),
    "waiting": ("request_id", schemas.EVIDENCE),
    "evidence": ("request_id", T.StructType([*schemas.EVIDENCE.fields, *ACCEPTED])),
}


def evidence_release_stream(
    evidence: DataFrame, requests: DataFrame, root: str, available_now: bool = True, buckets: int = BUCKETS
) -> StreamingQuery:
    """Start the intake of two streams under ``root``: photos and the requests they belong to.
    Each photo and request counts once, however often it is delivered."""
    store = KeyedTables(evidence.sparkSession, f"{root}/state", STATE, buckets)
    if store.latest() is None:
        store.publish(Commit(-1, {}))

    def apply(before: Commit, after: Commit, batch: DataFrame) -> None:
        arrived = batch.persist()
        named = store.buckets_of(arrived.select("request_id"))
        if not arrived.filter("request_id IS NULL").isEmpty():
            named = [*named, KEYLESS]
        seen = store.read(before, "requests", named).unionByName(arrived.filter("is_request").select(*SEEN.names))
        photos = store.read(before, "waiting", named).unionByName(
            arrived.filter("NOT is_request").select(*schemas.EVIDENCE.names)
        )
        # Found by ids alone; the images join by photo, which no large request can skew.
        found = photos.select("evidence_id", "request_id").join(seen, "request_id").select("evidence_id", "request_ts")
        waited = F.floor(F.timestamp_diff("MICROSECOND", F.col("create_ts"), F.col("request_ts")) / 1000000)
        accepted = photos.join(found, "evidence_id").withColumns(
            {
                "accepted_ts": F.greatest("create_ts", "request_ts"),
                "waited_seconds": F.greatest(waited, F.lit(0)).cast("long"),
            }
        )
        store.append(after, "evidence", accepted)
        store.replace(after, "waiting", photos.join(found, "evidence_id", "left_anti"), named)
        store.replace(after, "requests", seen, named)
        arrived.unpersist()

    photos = evidence.withColumn("sequence", E.order_sequence()).dropDuplicates(["evidence_id"])
    created = requests.select("request_id", F.col("create_ts").alias("request_ts")).dropDuplicates(["request_id"])
    both = photos.withColumn("is_request", F.lit(False)).unionByName(
        created.withColumn("is_request", F.lit(True)), allowMissingColumns=True
    )
    return keyed_stream(both, store, root, apply, available_now)


def accepted_photos(spark: SparkSession, root: str) -> DataFrame:
    """The evidence table: every photo whose request has come, with when it was accepted."""
    return KeyedTables(spark, f"{root}/state", STATE).read_appended("evidence")


def waiting_photos(spark: SparkSession, root: str) -> DataFrame:
    """The photos still in quarantine."""
    store = KeyedTables(spark, f"{root}/state", STATE)
    return store.read(store.latest(), "waiting")
