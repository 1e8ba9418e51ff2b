"""Batch jobs that change the desk's tables.

Every job reads its inputs, checks what must hold before anything is
written (schemas, the charge product), then writes each output table as
Parquet under an output folder it is given. Outputs of one run never
overwrite anything: each run writes into its own fresh folder. The query
functions at the bottom run a job into a fresh folder under the cluster's
shared checkpoint folder and return the written result.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetdesk.functions import expressions as X
from fleetdesk.operators import billing, documents, evidence as E, numbering, report as R, sync, tax
from fleetdesk.operators.ranking import consecutive_numbers
from fleetdesk.plans import billing as billing_queries, params
from fleetdesk.plans import changes as change_queries, reports as report_queries
from fleetdesk.plans.sqlparts import DISTINCT_REQUESTS, NET_CHARGE, unnumbered_sql
from fleetdesk.sources import schemas
from fleetdesk.sources.files import write_files
from fleetdesk.sources.sequence import NumberSequence
from fleetdesk.sources.tables import (
    Tables,
    check_schema,
    new_run_folder,
    read_declared,
    stager,
    table_path,
    write_table,
)


def _counter_table(spark: SparkSession, value: int | None) -> DataFrame:
    return spark.createDataFrame([(value,)], "next_number bigint")


# ------------------------------------------------------------ snapshot load


def request_snapshot_load_job(spark: SparkSession, raw_path: str, out: str) -> str:
    """Load a raw requests export into a clean snapshot, one row per request.

    The file is read with the declared schema (a missing column is an
    error), identical repeated rows are dropped, values are kept as they are.
    Returns the path of the written snapshot."""
    raw = read_declared(spark, raw_path, schemas.REQUESTS, "requests", every_part=True)
    path = f"{out}/requests"
    write_table(raw.dropDuplicates(["request_id"]), path)
    return path


def request_snapshot_load(spark: SparkSession, folder: str) -> DataFrame:
    """The clean request snapshot of a raw export."""
    path = request_snapshot_load_job(spark, table_path(folder, "requests"), new_run_folder(spark, "snapshot"))
    return spark.read.parquet(path).select(
        "request_id", "name", "report_number", "charge_amount", "rental_line_id", "currency_id", "company_id", "create_ts"
    )


# ------------------------------------------------------------ billing


def bill_requests_job(
    requests: DataFrame,
    charges: DataFrame,
    rental_lines: DataFrame,
    products: DataFrame,
    currencies: DataFrame,
    out: str,
    as_of: dt.datetime,
    tz: str,
) -> dict[str, str]:
    """Bill every request with a rental line: upsert its net damage charge
    and set the line's service currency. Fails before writing anything when
    a request needs billing and no charge product exists."""
    product = tax.fetch_charge_product(products)
    rows = billing.charge_rows(requests, product, currencies, as_of, tz)
    new_charges = billing.charge_upsert(charges, rows)
    new_lines = billing.rental_currency_update(rental_lines, requests)
    paths = {"rental_charges": f"{out}/rental_charges", "rental_lines": f"{out}/rental_lines"}
    write_table(new_charges, paths["rental_charges"])
    write_table(new_lines, paths["rental_lines"])
    return paths


def bill_all_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The rental charges table after billing every request with a rental line."""
    t = Tables(spark, folder)
    paths = bill_requests_job(
        t.requests, t.rental_charges, t.rental_lines, t.products, t.currencies,
        new_run_folder(spark, "billing"), params.AS_OF, params.TZ,
    )
    return spark.read.parquet(paths["rental_charges"])


# ------------------------------------------------------------ intake


def request_intake_job(
    requests_table: str,
    batch: DataFrame,
    charges: DataFrame,
    rental_lines: DataFrame,
    products: DataFrame,
    currencies: DataFrame,
    out: str,
    next_number: int | Callable[[int], int] | None,
    as_of: dt.datetime,
    tz: str,
) -> dict[str, str]:
    """Append a batch of new requests to the requests table at
    ``requests_table``: default the amount, number the unnumbered ones, store
    them, then bill them.

    ``batch`` must hold every declared request column; it is checked before
    anything is written. Only the new rows are written to the table (an
    append); existing rows are unchanged, even unnumbered ones. The new rows,
    the next counter value, the charges and the lines also go under ``out``."""
    spark = batch.sparkSession
    check_schema(batch.schema, schemas.REQUESTS, "request batch")
    product = tax.fetch_charge_product(products)
    # A request with a rental line needs the product; check before any write.
    billing.ensure_product_for(batch, product)
    defaulted = batch.withColumn("charge_amount", F.coalesce("charge_amount", F.lit(0).cast("decimal(18,2)")))
    numbered, counter = numbering.report_numbering(defaulted, next_number, as_of, tz)
    new_rows = numbered.drop("assigned").select(*[f.name for f in schemas.REQUESTS.fields])
    paths = {
        "new_requests": f"{out}/new_requests",
        "requests": requests_table,
        "counter": f"{out}/counter",
        "rental_charges": f"{out}/rental_charges",
        "rental_lines": f"{out}/rental_lines",
    }
    write_table(new_rows, paths["new_requests"])
    write_table(counter, paths["counter"], partitions=1)
    stored_new = spark.read.parquet(paths["new_requests"])
    rows = billing.charge_rows(stored_new, product, currencies, as_of, tz)
    write_table(billing.charge_upsert(charges, rows), paths["rental_charges"])
    write_table(billing.rental_currency_update(rental_lines, stored_new), paths["rental_lines"])
    # Last, so that a run that fails earlier can be repeated without adding requests twice.
    stored_new.write.mode("append").parquet(requests_table)
    return paths


def _intake_of_odd_requests(t: Tables, run: str) -> tuple[dict[str, str], NumberSequence]:
    """The intake's written tables, and the counter it has numbered from."""
    # The even-numbered requests form the live requests table of this run.
    requests_table = f"{run}/requests"
    write_table(t.requests.filter(F.col("request_id") % 2 == 0), requests_table)
    batch = t.requests.filter(F.col("request_id") % 2 == 1)
    numbers = NumberSequence(t.spark, f"{run}/numbers", params.NEXT_NUMBER)
    paths = request_intake_job(
        requests_table, batch, t.rental_charges, t.rental_lines, t.products, t.currencies,
        run, numbers.for_run("intake"), params.AS_OF, params.TZ,
    )
    return paths, numbers


def request_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Intake of the odd-numbered requests as a new batch onto the even ones."""
    paths, _ = _intake_of_odd_requests(Tables(spark, folder), new_run_folder(spark, "intake"))
    new_ids = spark.read.parquet(paths["new_requests"]).select("request_id").withColumn("is_new", F.lit(True))
    return (
        spark.read.parquet(paths["requests"])
        .join(new_ids, "request_id", "left")
        .select("request_id", "report_number", "charge_amount", F.coalesce("is_new", F.lit(False)).alias("is_new"))
    )


def request_duplication_job(
    requests_table: str,
    evidence: DataFrame,
    charges: DataFrame,
    rental_lines: DataFrame,
    products: DataFrame,
    currencies: DataFrame,
    out: str,
    numbers: Callable[[int], int],
    as_of: dt.datetime,
    tz: str,
) -> dict[str, str]:
    """Duplicate every request in the table at ``requests_table`` and bill the duplicates.

    A duplicate keeps its original's fields but gets a new id and a new report number, both in
    the order of the originals' ids; photos stay with the original. New ids follow the largest
    one that any request, photo or charge names, so no orphan finds a parent. ``numbers``
    reserves so many report numbers and gives the first. The requests table gets the duplicates
    last, so that a run that fails earlier can be repeated."""
    spark = charges.sparkSession
    requests = read_declared(spark, requests_table, schemas.REQUESTS, "requests")
    product = tax.fetch_charge_product(products)
    billing.ensure_product_for(requests, product)
    ids = requests.select("request_id").union(evidence.select("request_id")).union(charges.select("request_id"))
    first_id = (ids.agg(F.max("request_id")).first()[0] or 0) + 1
    first_number = numbers(requests.count())
    copied = consecutive_numbers(
        requests.withColumnRenamed("request_id", "original_id"), ["original_id"], "request_id", start=first_id
    )
    year = F.lit(numbering.local_year_of(as_of, tz))
    duplicates = copied.withColumns(
        {
            "charge_amount": F.coalesce("charge_amount", F.lit(0).cast("decimal(18,2)")),
            "report_number": X.format_report_number(F.col("request_id") - first_id + first_number, year),
        }
    )
    stage = stager(out)
    stored = stage(duplicates.select("original_id", *schemas.REQUESTS.names), "duplicates")
    rows = billing.charge_rows(stored, product, currencies, as_of, tz)
    paths = {n: f"{out}/{n}" for n in ("duplicates", "rental_charges", "rental_lines")} | {"requests": requests_table}
    write_table(billing.charge_upsert(charges, rows), paths["rental_charges"])
    write_table(billing.rental_currency_update(rental_lines, stored), paths["rental_lines"])
    stored.drop("original_id").write.mode("append").parquet(requests_table)
    return paths


def request_duplication(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicates of all requests after an intake, numbered from the counter it left, with the
    net amount billed for each."""
    t = Tables(spark, folder)
    run = new_run_folder(spark, "duplication")
    taken, numbers = _intake_of_odd_requests(t, f"{run}/intake")
    paths = request_duplication_job(
        taken["requests"], t.evidence, spark.read.parquet(taken["rental_charges"]),
        spark.read.parquet(taken["rental_lines"]), t.products, t.currencies,
        f"{run}/duplicates", numbers.for_run("duplication"), params.AS_OF, params.TZ,
    )
    billed = spark.read.parquet(paths["rental_charges"]).select("request_id", F.col("amount").alias("net_amount"))
    return (
        spark.read.parquet(paths["duplicates"])
        .join(billed, "request_id", "left")
        .select("request_id", "original_id", "report_number", "rental_line_id", "charge_amount", "net_amount")
    )


# ------------------------------------------------------------ updates


def request_update_job(
    requests: DataFrame,
    changes: DataFrame,
    charges: DataFrame,
    rental_lines: DataFrame,
    products: DataFrame,
    currencies: DataFrame,
    out: str,
    next_number: int | None,
    tz: str,
) -> dict[str, str]:
    """Apply a batch of changes (redelivered ones dropped): write the new
    request snapshot, the next counter value, the re-billed charges, the line
    currencies and the audit trail of tracked fields."""
    spark = requests.sparkSession
    product = tax.fetch_charge_product(products)
    result = sync.apply_updates(
        requests, changes, charges, rental_lines, product, currencies, next_number, tz, stage=stager(f"{out}/staged")
    )
    paths = {
        name: f"{out}/{name}" for name in ("requests", "counter", "rental_charges", "rental_lines", "audit_log")
    }
    paths["backfill"] = f"{out}/staged/backfill"
    issued = result.backfill.agg(F.count(F.lit(1)).alias("n")).first().n
    next_value = None if next_number is None else next_number + issued
    write_table(_counter_table(spark, next_value), paths["counter"], partitions=1)
    write_table(result.requests, paths["requests"])
    write_table(result.charges, paths["rental_charges"])
    write_table(result.rental_lines, paths["rental_lines"])
    write_table(result.audit, paths["audit_log"])
    return paths


def request_update_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The request snapshot after applying all changes with number backfill."""
    t = Tables(spark, folder)
    paths = request_update_job(
        t.requests, t.request_changes, t.rental_charges, t.rental_lines, t.products, t.currencies,
        new_run_folder(spark, "update"), params.NEXT_NUMBER, params.TZ,
    )
    return spark.read.parquet(paths["requests"]).select("request_id", *schemas.PATCHABLE_FIELDS)


def _replay(spark: SparkSession, folder: str) -> tuple[sync.UpdateResult, str]:
    """Every change's effects, not yet written but for shared steps, and the run's folder."""
    t = Tables(spark, folder)
    run = new_run_folder(spark, "replay")
    result = sync.apply_updates(
        t.requests, t.request_changes, t.rental_charges, t.rental_lines, tax.fetch_charge_product(t.products),
        t.currencies, params.NEXT_NUMBER, params.TZ, stage=stager(f"{run}/staged"),
    )
    return result, run


def charge_sync_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The rental charges table after replaying every change's billing effect."""
    result, run = _replay(spark, folder)
    return stager(run)(result.charges, "rental_charges")


def charge_sync_replay_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The rental lines with the currency last billed on each by the changes."""
    result, run = _replay(spark, folder)
    return stager(run)(result.rental_lines, "rental_lines")


CHARGE_SYNC_REPLAY_LINES_SQL = f"""
WITH billed AS (
  SELECT rental_line_id, arg_max(currency_id, (change_id, request_id)) AS currency
  FROM ({change_queries.SYNC_TRIGGERS_SQL}) JOIN ({change_queries.REQUEST_PATCH_SQL}) USING (change_id, request_id)
  WHERE rental_line_id IS NOT NULL AND currency_id IS NOT NULL GROUP BY rental_line_id)
SELECT l.* REPLACE (coalesce(b.currency, l.service_currency_id) AS service_currency_id)
FROM rental_lines l LEFT JOIN billed b USING (rental_line_id)
"""


# ------------------------------------------------------------ evidence


def evidence_intake_job(evidence: DataFrame, requests: DataFrame, out: str) -> dict[str, str]:
    """Load photo evidence: default its order, write rows whose request exists
    to the evidence table and quarantine the others."""
    checked = E.evidence_intake(evidence, requests)
    paths = {"evidence": f"{out}/evidence", "quarantine": f"{out}/evidence_quarantine"}
    # Staged once so that both outputs come from one evaluation of the intake.
    write_table(checked, f"{out}/staged")
    staged = evidence.sparkSession.read.parquet(f"{out}/staged")
    write_table(staged.filter(F.col("is_valid")).drop("is_valid"), paths["evidence"])
    write_table(staged.filter(~F.col("is_valid")).drop("is_valid"), paths["quarantine"])
    return paths


def evidence_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct photo evidence with default order, valid and quarantined rows."""
    t = Tables(spark, folder)
    paths = evidence_intake_job(t.evidence, t.requests, new_run_folder(spark, "evidence"))
    cols = ["evidence_id", "request_id", "sequence", "name", "description", "image"]
    valid = spark.read.parquet(paths["evidence"]).select(*cols).withColumn("is_valid", F.lit(True))
    invalid = spark.read.parquet(paths["quarantine"]).select(*cols).withColumn("is_valid", F.lit(False))
    return valid.unionByName(invalid)


# ------------------------------------------------------------ deletion


def request_deletion_job(
    requests: DataFrame, deleted_ids: DataFrame, evidence: DataFrame, charges: DataFrame, out: str
) -> dict[str, str]:
    """Delete requests: drop them from the snapshot, remove their photos and
    keep their charges with the request link cleared. Writes a summary of
    what each deleted request lost."""
    deleted = deleted_ids.select("request_id").distinct()
    gone = deleted.withColumn("_deleted", F.lit(True))
    detached = (
        charges.join(gone, "request_id", "left")
        .withColumn("request_id", F.when(F.col("_deleted").isNull(), F.col("request_id")))
        .select(*charges.columns)
    )
    removed = evidence.join(deleted, "request_id", "left_semi").groupBy("request_id").agg(
        F.count(F.lit(1)).alias("evidence_removed")
    )
    cut = charges.join(deleted, "request_id", "left_semi").groupBy("request_id").agg(
        F.count(F.lit(1)).alias("charges_detached")
    )
    summary = (
        deleted.join(removed, "request_id", "left")
        .join(cut, "request_id", "left")
        .select(
            "request_id",
            F.coalesce("evidence_removed", F.lit(0)).cast("long").alias("evidence_removed"),
            F.coalesce("charges_detached", F.lit(0)).cast("long").alias("charges_detached"),
        )
    )
    paths = {n: f"{out}/{n}" for n in ("requests", "evidence", "rental_charges", "deletions")}
    write_table(requests.join(deleted, "request_id", "left_anti"), paths["requests"])
    write_table(E.cascade_delete(evidence, deleted), paths["evidence"])
    write_table(detached, paths["rental_charges"])
    write_table(summary, paths["deletions"])
    return paths


def request_deletion(spark: SparkSession, folder: str) -> DataFrame:
    """Deletion of every request whose id is divisible by 37."""
    t = Tables(spark, folder)
    deleted = t.requests.filter(F.col("request_id") % params.DELETE_EVERY == 0)
    paths = request_deletion_job(t.requests, deleted, t.evidence, t.rental_charges, new_run_folder(spark, "deletion"))
    return spark.read.parquet(paths["deletions"])


def charge_detach(spark: SparkSession, folder: str) -> DataFrame:
    """Charges with the request link of deleted requests cleared (not written)."""
    t = Tables(spark, folder)
    deleted = t.requests.filter(F.col("request_id") % params.DELETE_EVERY == 0).select("request_id").distinct()
    gone = deleted.withColumn("_deleted", F.lit(True))
    return (
        t.rental_charges.join(gone, "request_id", "left")
        .withColumn("request_id", F.when(F.col("_deleted").isNull(), F.col("request_id")))
        .select("charge_id", "rental_line_id", "request_id", "amount", "description", "charge_date", "product_id", "quantity")
    )


# ------------------------------------------------------------ documents


def report_documents_job(t: Tables, out: str, as_of: dt.datetime) -> str:
    """Assemble every request's technical report and write them in bulk as
    (request_id, file_name, n_evidence, html) rows."""
    docs = R.report_documents(
        t.requests, t.evidence, t.employees, t.partners, t.vehicles, t.equipment, t.currencies, as_of
    )
    path = f"{out}/report_documents"
    write_table(docs, path)
    return path


def report_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every request's full technical report document, written in bulk."""
    path = report_documents_job(Tables(spark, folder), new_run_folder(spark, "documents"), params.AS_OF)
    return spark.read.parquet(path)


def report_parts_job(t: Tables, requests: DataFrame, out: str, as_of: dt.datetime) -> DataFrame:
    """Write the report sections of the given requests and return them read back."""
    evidence = t.evidence.join(requests.select("request_id"), "request_id", "left_semi")
    parts = documents.report_parts(
        requests, evidence, t.employees, t.partners, t.vehicles, t.equipment, t.currencies, as_of
    )
    return stager(out)(parts, "report_parts")


def report_documents_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Every request's nine report sections in a fixed markup, photos in parts of their own."""
    t = Tables(spark, folder)
    return report_parts_job(t, t.requests, new_run_folder(spark, "sections"), params.AS_OF)


def report_print_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """The reports that users picked, per print job and in the order picked. A request
    picked by several jobs is assembled once."""
    t = Tables(spark, folder)
    run = new_run_folder(spark, "prints")
    picked = stager(run)(documents.picked_requests(t.print_jobs, t.requests), "picked")
    parts = report_parts_job(t, t.requests.join(picked, "request_id", "left_semi"), run, params.AS_OF)
    printed = picked.join(parts, "request_id").select(
        "print_id", "position", "request_id", "file_name", "section", "part", "html"
    )
    return stager(run)(printed, "printed")


def report_files_job(t: Tables, requests: DataFrame, out: str, as_of: dt.datetime) -> DataFrame:
    """Write the report of each given request to one HTML file under ``out/reports``.

    Returns (request_id, file_name, path, n_parts, n_bytes, sha256). ``file_name`` is the name
    offered for download; ``path`` is where the file lies, by request id."""
    parts = report_parts_job(t, requests, out, as_of)
    files = write_files(parts, "request_id", ["section", "part"], "html", f"{out}/reports", stager(out), ".html")
    names = requests.select("request_id", R.file_name(F.col("report_number"), F.col("name")).alias("file_name"))
    return names.join(files.withColumnRenamed("key", "request_id"), "request_id")


def report_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every request's whole technical report as one file, with its size and checksum."""
    t = Tables(spark, folder)
    files = report_files_job(t, t.requests, new_run_folder(spark, "report-files"), params.AS_OF)
    return files.select("request_id", "file_name", "n_parts", "n_bytes", "sha256")


# ------------------------------------------------------------ reference SQL

REQUEST_SNAPSHOT_LOAD_SQL = """
SELECT DISTINCT request_id, name, report_number, charge_amount, rental_line_id, currency_id, company_id, create_ts
FROM requests
"""

REQUEST_INTAKE_SQL = f"""
WITH r AS (SELECT DISTINCT request_id, report_number, charge_amount FROM requests),
n AS (SELECT request_id, report_number, charge_amount,
        report_number IS NULL OR report_number IN ('', '/') AS todo FROM r WHERE request_id % 2 = 1)
SELECT request_id, report_number, charge_amount, false AS is_new FROM r WHERE request_id % 2 = 0
UNION ALL
SELECT request_id,
  CASE WHEN todo THEN printf('ITM%08d-%d', {params.NEXT_NUMBER - 1}
                              + row_number() OVER (PARTITION BY todo ORDER BY request_id), 2024)
       ELSE report_number END,
  coalesce(charge_amount, 0), true
FROM n
"""

# Tax removal depends on nothing that a duplicate changes, so its original's net amount holds.
REQUEST_DUPLICATION_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (ORDER BY request_id) AS place FROM {DISTINCT_REQUESTS}),
ids AS (SELECT request_id FROM requests UNION ALL SELECT request_id FROM evidence
        UNION ALL SELECT request_id FROM rental_charges),
given AS (SELECT count(*) AS n FROM r WHERE request_id % 2 = 1 AND {unnumbered_sql('report_number')})
SELECT (SELECT max(request_id) FROM ids) + place AS request_id, request_id AS original_id,
  printf('ITM%08d-%d', {params.NEXT_NUMBER - 1} + (SELECT n FROM given) + place, 2024) AS report_number,
  rental_line_id, coalesce(charge_amount, 0) AS charge_amount,
  CASE WHEN rental_line_id IS NOT NULL THEN n.net END AS net_amount
FROM r JOIN {NET_CHARGE} n USING (request_id)
"""

CHARGE_DETACH_SQL = f"""
SELECT charge_id, rental_line_id,
  CASE WHEN request_id IN (SELECT request_id FROM requests WHERE request_id % {params.DELETE_EVERY} = 0)
       THEN NULL ELSE request_id END AS request_id,
  amount, description, charge_date, product_id, quantity
FROM rental_charges
"""

REQUEST_DELETION_SQL = f"""
WITH d AS (SELECT DISTINCT request_id FROM requests WHERE request_id % {params.DELETE_EVERY} = 0)
SELECT d.request_id,
  (SELECT count(DISTINCT evidence_id) FROM evidence e WHERE e.request_id = d.request_id) AS evidence_removed,
  (SELECT count(*) FROM rental_charges c WHERE c.request_id = d.request_id) AS charges_detached
FROM d
"""

# Billing every request is the upsert of all charge rows.
BILL_ALL_REQUESTS_SQL = billing_queries.CHARGE_UPSERT_SQL
EVIDENCE_INTAKE_SQL = report_queries.EVIDENCE_INTAKE_SQL

_FINAL_WITH_BACKFILL = ", ".join(
    f"arg_max(struct_pack(v := {'coalesce(nb.report_number, ev.v_report_number)' if f == 'report_number' else 'ev.v_' + f}), "
    f"ev.change_id) FILTER (WHERE {'nb.report_number IS NOT NULL OR ' if f == 'report_number' else ''}"
    f"list_contains(ev.changed_fields, '{f}')) AS last_{f}"
    for f in schemas.PATCHABLE_FIELDS
)

REQUEST_UPDATE_BATCH_SQL = f"""
WITH {change_queries._BACKFILL_EVENTS},
lasts AS (SELECT ev.request_id, {_FINAL_WITH_BACKFILL}
          FROM ev LEFT JOIN numbered nb ON nb.change_id = ev.change_id AND nb.request_id = ev.request_id
          GROUP BY ev.request_id)
SELECT b.request_id, {", ".join(f"CASE WHEN l.last_{f} IS NULL THEN b.{f} ELSE l.last_{f}.v END AS {f}"
                                for f in schemas.PATCHABLE_FIELDS)}
FROM base b LEFT JOIN lasts l USING (request_id)
"""
