"""The desk's log of calls, in which requests are created as well as updated.

A call that creates a request becomes an empty request and a change that sets all its
fields, so everything that holds for changes holds for calls: numbering, billing, and the
order of call ids, whatever the time stamps say.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetdesk.sources.schemas import PATCHABLE_FIELDS

#: The values that a call carries.
CALL_FIELDS = ["rental_line_id", "currency_id", "charge_amount", "report_number"]


def calls_as_changes(calls: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(requests with the newly created ones, empty; the changes that the calls make).

    Calls that do nothing are left out: creations of a request that exists, writes to one
    that doesn't exist yet, and other kinds. ``calls`` holds each call once."""
    created = (
        calls.filter("kind = 'create'")
        .groupBy("request_id")
        .agg(F.min("call_id").alias("first_call"), F.min_by("company_id", "call_id").alias("company_id"))
        .join(requests.select("request_id"), "request_id", "left_anti")
    )
    known = requests.select("request_id", F.lit(None).cast("long").alias("first_call"))
    exists = created.select("request_id", "first_call").unionByName(known)
    create = F.col("kind") == "create"
    settable = F.array(*[F.lit(f) for f in [*CALL_FIELDS, "charge_currency_id"]])
    amount = F.when(create, F.coalesce("charge_amount", F.lit(0).cast("decimal(18,2)"))).otherwise(F.col("charge_amount"))
    changes = (
        calls.join(exists, "request_id")
        .filter(F.expr("IF(kind = 'create', call_id = first_call, kind = 'write' AND call_id > coalesce(first_call, call_id - 1))"))
        .withColumn("charge_amount", amount)
        .select(
            F.col("call_id").alias("change_id"),
            "ts",
            F.array("request_id").alias("request_ids"),
            F.when(create, settable).otherwise(F.array_intersect("changed_fields", settable)).alias("changed_fields"),
            *[F.col(f) if f in CALL_FIELDS else F.lit(None).alias(f) for f in PATCHABLE_FIELDS],
        )
    )
    return requests.unionByName(created.select("request_id", "company_id"), allowMissingColumns=True), changes
