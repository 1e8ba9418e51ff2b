"""Streaming queries over a folder of desk tables.

Each function starts its stream(s) on the folder's tables with an
available-now trigger, waits until the input is drained, and returns the
table the stream maintains. Outputs and checkpoints go to a fresh folder
under the cluster's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetdesk.operators import tax
from fleetdesk.plans import changes as change_queries, params
from fleetdesk.plans.sqlparts import CHARGE_PRODUCT_TAXES, DISTINCT_EVIDENCE, DISTINCT_REQUESTS, net_sql, strip_sql, unnumbered_sql
from fleetdesk.sources.sequence import NumberSequence
from fleetdesk.sources.tables import Tables, new_run_folder, stream_table
from fleetdesk.streaming import audit, charges, hourly, ingest, releases


def change_stream_ingest(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct changes of the change stream, valid and quarantined."""
    run = new_run_folder(spark, "change-intake")
    source = stream_table(spark, folder, "request_changes", max_files_per_trigger)
    ingest.await_all(ingest.change_ingest_streams(source, f"{run}/tables", f"{run}/checkpoints"))
    cols = ["change_id", "ts", "n_requests", "fields", "valid"]
    return (
        spark.read.parquet(f"{run}/tables/changes")
        .select(*cols)
        .unionByName(spark.read.parquet(f"{run}/tables/changes_quarantine").select(*cols))
    )


def evidence_intake_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Photo evidence ingested as a stream, valid and quarantined rows."""
    run = new_run_folder(spark, "evidence-intake")
    t = Tables(spark, folder)
    source = stream_table(spark, folder, "evidence", max_files_per_trigger)
    ingest.await_all(ingest.evidence_intake_streams(source, t.requests, f"{run}/tables", f"{run}/checkpoints"))
    cols = ["evidence_id", "request_id", "sequence"]
    valid = spark.read.parquet(f"{run}/tables/evidence").select(*cols).withColumn("is_valid", F.lit(True))
    invalid = spark.read.parquet(f"{run}/tables/evidence_quarantine").select(*cols).withColumn("is_valid", F.lit(False))
    return valid.unionByName(invalid)


def evidence_release_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Photos and requests taken in as streams: when each photo's request let it in, and how
    long it waited; nulls while it still waits."""
    run = new_run_folder(spark, "evidence-release")
    evidence, requests = (stream_table(spark, folder, name, max_files_per_trigger) for name in ("evidence", "requests"))
    releases.evidence_release_stream(evidence, requests, run).awaitTermination()
    photos = releases.accepted_photos(spark, run).unionByName(releases.waiting_photos(spark, run), allowMissingColumns=True)
    return photos.select("evidence_id", "request_id", "sequence", "accepted_ts", "waited_seconds")


EVIDENCE_RELEASE_STREAM_SQL = f"""
SELECT evidence_id, e.request_id, coalesce(sequence, 10) AS sequence,
  CASE WHEN r.request_id IS NOT NULL THEN greatest(e.create_ts, r.create_ts) END AS accepted_ts,
  CASE WHEN r.request_id IS NOT NULL THEN greatest(0, datesub('second', e.create_ts, r.create_ts)) END AS waited_seconds
FROM {DISTINCT_EVIDENCE} e LEFT JOIN {DISTINCT_REQUESTS} r USING (request_id)
"""


def audit_log_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The audit log of tracked fields, appended as changes stream in."""
    run = new_run_folder(spark, "audit")
    t = Tables(spark, folder)
    source = stream_table(spark, folder, "request_changes", max_files_per_trigger)
    audit.audit_log_stream(source, t.requests, run).awaitTermination()
    return audit.audit_log(spark, run)


def changes_per_hour_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly update counts maintained over the change stream."""
    run = new_run_folder(spark, "hourly")
    source = stream_table(spark, folder, "request_changes", max_files_per_trigger)
    hourly.hourly_counts_stream(source, f"{run}/windows", f"{run}/checkpoint").awaitTermination()
    return hourly.current_hourly_counts(spark, f"{run}/windows")


def charge_sync_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rental charges kept current by the change stream, once it is drained."""
    run = new_run_folder(spark, "charge-sync")
    t = Tables(spark, folder)
    initial = {"requests": t.requests, "rental_charges": t.rental_charges, "rental_lines": t.rental_lines}
    source = stream_table(spark, folder, "request_changes", max_files_per_trigger)
    numbers = NumberSequence(spark, f"{run}/numbers", params.NEXT_NUMBER)
    charges.charge_sync_stream(
        source, initial, tax.fetch_charge_product(t.products), t.currencies, run, numbers, params.TZ
    ).awaitTermination()
    return charges.current_table(spark, run, "rental_charges")


def request_intake_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Requests created, numbered and billed as the desk's calls stream in, with their charges."""
    run = new_run_folder(spark, "request-intake")
    t = Tables(spark, folder)
    source = stream_table(spark, folder, "desk_calls", max_files_per_trigger)
    numbers = NumberSequence(spark, f"{run}/numbers", params.NEXT_NUMBER)
    charges.request_intake_stream(
        source, t.rental_lines, tax.fetch_charge_product(t.products), t.currencies, run, numbers, params.TZ
    ).awaitTermination()
    return charges.billed_requests(spark, run)


REQUEST_INTAKE_STREAM_SQL = f"""
WITH calls AS (SELECT DISTINCT * FROM desk_calls),
created AS (SELECT request_id, min(call_id) AS first_call, arg_min(company_id, call_id) AS company
  FROM calls WHERE kind = 'create' GROUP BY request_id),
done AS (SELECT c.* REPLACE (
    CASE WHEN kind = 'create' THEN ['rental_line_id', 'currency_id', 'charge_amount', 'report_number'] ELSE changed_fields END
      AS changed_fields,
    CASE WHEN kind = 'create' THEN coalesce(charge_amount, 0) ELSE charge_amount END AS charge_amount), company
  FROM calls c JOIN created USING (request_id)
  WHERE call_id = first_call OR (kind = 'write' AND call_id > first_call)),
numbered AS (SELECT call_id, printf('ITM%08d-%d', {params.NEXT_NUMBER - 1} + row_number() OVER (ORDER BY call_id),
    year(ts - INTERVAL 5 HOUR)) AS issued
  FROM done WHERE list_contains(changed_fields, 'report_number') AND {unnumbered_sql('report_number')}),
states AS (SELECT call_id, ts, request_id, company, changed_fields,
    {", ".join(
        f"last_value(CASE WHEN list_contains(changed_fields, '{f}') THEN struct_pack(v := {v}) END IGNORE NULLS) "
        f"OVER (PARTITION BY request_id ORDER BY call_id).v AS {f}"
        for f, v in [("rental_line_id", "rental_line_id"), ("currency_id", "currency_id"),
                     ("charge_amount", "charge_amount"), ("report_number", "coalesce(issued, report_number)")])}
  FROM done LEFT JOIN numbered USING (call_id)),
billed AS (SELECT DISTINCT ON (request_id, rental_line_id) * FROM states
  WHERE rental_line_id IS NOT NULL AND list_has_any(changed_fields, ['charge_amount', 'charge_currency_id', 'report_number'])
  ORDER BY request_id, rental_line_id, call_id DESC),
taxed AS (SELECT b.*, (SELECT count(*) FROM {CHARGE_PRODUCT_TAXES} t WHERE t.company_id IS NULL OR t.company_id = b.company) AS n,
    (SELECT coalesce(sum(t.rate_pct), 0) FROM {CHARGE_PRODUCT_TAXES} t WHERE t.company_id IS NULL OR t.company_id = b.company) AS rates
  FROM billed b)
SELECT s.request_id, b.rental_line_id, s.report_number, CAST(b.ts - INTERVAL 5 HOUR AS DATE) AS charge_date,
  CASE WHEN b.request_id IS NOT NULL THEN {net_sql('coalesce(b.charge_amount, 0)', 'b.rates', 'b.n > 0', 'cur.decimal_places')} END
    AS amount,
  CASE WHEN b.request_id IS NOT NULL THEN {strip_sql("coalesce(b.report_number, '')")} END AS description
FROM (SELECT request_id, arg_max(struct_pack(v := report_number), call_id).v AS report_number FROM states GROUP BY request_id) s
LEFT JOIN taxed b USING (request_id) LEFT JOIN currencies cur ON cur.currency_id = b.currency_id
"""


# Once drained, each stream holds exactly what its batch form computes.
CHANGE_STREAM_INGEST_SQL = change_queries.CHANGE_STREAM_INGEST_SQL
AUDIT_LOG_STREAM_SQL = change_queries.FIELD_CHANGE_LOG_SQL
CHANGES_PER_HOUR_STREAM_SQL = change_queries.CHANGES_PER_HOUR_SQL
EVIDENCE_INTAKE_STREAM_SQL = f"""
SELECT evidence_id, request_id, coalesce(sequence, 10) AS sequence,
       request_id IN (SELECT request_id FROM requests) AS is_valid
FROM {DISTINCT_EVIDENCE}
"""
