"""Audit and statistics queries: billing checks, numbering audits,
workloads, vehicle history, photo statistics, copies, partner hierarchy and
approximate summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetdesk.operators import analytics as A, evidence as E, numbering, tax
from fleetdesk.plans import params
from fleetdesk.plans.reports import _PROFILE
from fleetdesk.plans.sqlparts import DISTINCT_EVIDENCE, DISTINCT_REQUESTS, NET_CHARGE, strip_sql
from fleetdesk.sources.schemas import REQUESTS
from fleetdesk.sources.tables import Tables


def _netted_billable(t: Tables) -> DataFrame:
    product = tax.fetch_charge_product(t.products)
    return tax.with_net(t.distinct_where("requests", F.col("rental_line_id").isNotNull()), product, t.currencies)


def unnumbered_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests whose technical report still has no number."""
    return numbering.unnumbered_requests(Tables(spark, folder).requests).select("request_id", "report_number")


UNNUMBERED_REQUESTS_SQL = f"""
SELECT request_id, report_number FROM {DISTINCT_REQUESTS}
WHERE report_number IS NULL OR report_number IN ('', '/')
"""


def report_numbering(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers for the unnumbered requests of a new batch (odd ids)."""
    t = Tables(spark, folder)
    new_rows = t.requests.filter(F.col("request_id") % 2 == 1)
    numbered, _ = numbering.report_numbering(new_rows, params.NEXT_NUMBER, params.AS_OF, params.TZ)
    return numbered.select("request_id", "report_number", "assigned")


REPORT_NUMBERING_SQL = f"""
WITH n AS (SELECT DISTINCT request_id, report_number FROM {DISTINCT_REQUESTS} WHERE request_id % 2 = 1)
SELECT request_id, report_number, false AS assigned FROM n WHERE NOT (report_number IS NULL OR report_number IN ('', '/'))
UNION ALL
SELECT request_id, printf('ITM%08d-%d', {params.NEXT_NUMBER - 1} + row_number() OVER (ORDER BY request_id), 2024), true
FROM n WHERE report_number IS NULL OR report_number IN ('', '/')
"""


def duplicate_charge_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Rental line and request pairs billed more than once."""
    return A.duplicate_charge_keys(Tables(spark, folder).rental_charges)


DUPLICATE_CHARGE_KEYS_SQL = """
SELECT rental_line_id, request_id, count(*) AS n_charges, list_sort(list(charge_id)) AS charge_ids,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM rental_charges WHERE rental_line_id IS NOT NULL AND request_id IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""


def stale_line_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Charges left on a rental line that their request no longer uses."""
    t = Tables(spark, folder)
    return A.stale_line_charges(t.rental_charges, t.requests)


STALE_LINE_CHARGES_SQL = f"""
SELECT c.charge_id, c.request_id, c.rental_line_id AS charge_line_id, r.rental_line_id AS current_line_id, c.amount
FROM rental_charges c JOIN {DISTINCT_REQUESTS} r ON r.request_id = c.request_id
WHERE c.rental_line_id IS NOT NULL AND c.rental_line_id IS DISTINCT FROM r.rental_line_id
"""


def report_number_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Technical report numbers carried by more than one request."""
    return A.report_number_collisions(Tables(spark, folder).requests)


REPORT_NUMBER_COLLISIONS_SQL = f"""
WITH t AS (SELECT request_id, {strip_sql('report_number')} AS n FROM {DISTINCT_REQUESTS})
SELECT n AS report_number, count(*) AS n_requests, list_sort(list(request_id)) AS request_ids
FROM t WHERE n IS NOT NULL AND n NOT IN ('', '/') GROUP BY n HAVING count(*) >= 2
"""


def numbering_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps and repeats of sequence-issued report numbers per year."""
    return A.numbering_audit(Tables(spark, folder).requests)


NUMBERING_AUDIT_SQL = f"""
WITH t AS (SELECT {strip_sql('report_number')} AS n FROM {DISTINCT_REQUESTS}),
m AS (SELECT CAST(regexp_extract(n, '^ITM([0-9]{{8,}})-([0-9]{{4}})$', 2) AS INTEGER) AS year,
             TRY_CAST(regexp_extract(n, '^ITM([0-9]{{8,}})-([0-9]{{4}})$', 1) AS BIGINT) AS counter
      FROM t WHERE regexp_matches(n, '^ITM([0-9]{{8,}})-([0-9]{{4}})$'))
SELECT year, count(*) AS n_numbers, count(DISTINCT counter) AS n_distinct, min(counter) AS min_counter,
       max(counter) AS max_counter, count(*) - count(DISTINCT counter) AS n_repeated,
       max(counter) - min(counter) + 1 - count(DISTINCT counter) AS n_missing
FROM m GROUP BY year
"""


def rental_line_currency_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rental lines whose billed requests disagree on currency."""
    t = Tables(spark, folder)
    return A.rental_line_currency_conflicts(t.requests, t.rental_lines)


RENTAL_LINE_CURRENCY_CONFLICTS_SQL = f"""
WITH g AS (SELECT rental_line_id, list_sort(list(DISTINCT currency_id)) AS currencies,
                  arg_max(currency_id, request_id) AS winner
           FROM {DISTINCT_REQUESTS} WHERE rental_line_id IS NOT NULL AND currency_id IS NOT NULL
           GROUP BY rental_line_id HAVING count(DISTINCT currency_id) >= 2)
SELECT g.rental_line_id, g.currencies, g.winner, l.service_currency_id AS line_currency
FROM g LEFT JOIN rental_lines l USING (rental_line_id)
"""


def rental_line_charge_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Extra charges per rental line, maintenance apart from the rest."""
    t = Tables(spark, folder)
    return A.rental_line_charge_summary(t.rental_charges, t.rental_lines)


RENTAL_LINE_CHARGE_SUMMARY_SQL = """
SELECT c.rental_line_id, count(*) AS n_charges, count(c.request_id) AS n_maintenance,
  CAST(coalesce(sum(c.amount) FILTER (WHERE c.request_id IS NOT NULL), 0) AS DECIMAL(28,2)) AS maintenance_total,
  CAST(coalesce(sum(c.amount) FILTER (WHERE c.request_id IS NULL), 0) AS DECIMAL(28,2)) AS other_total,
  any_value(l.service_currency_id) AS service_currency_id
FROM rental_charges c LEFT JOIN rental_lines l USING (rental_line_id)
WHERE c.rental_line_id IS NOT NULL GROUP BY c.rental_line_id
"""


def workshop_workload_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Each workshop's requests and damage amounts per month."""
    t = Tables(spark, folder)
    return A.workshop_workload_monthly(t.distinct_where("requests", F.col("workshop_id").isNotNull()), t.partners)


WORKSHOP_WORKLOAD_MONTHLY_SQL = f"""
SELECT r.workshop_id, strftime(r.create_ts, '%Y-%m') AS month, any_value(p.name) AS workshop_name,
  count(*) AS n_requests, count(*) FILTER (WHERE r.charge_amount > 0) AS n_charged,
  CAST(coalesce(sum(r.charge_amount), 0) AS DECIMAL(28,2)) AS gross_total
FROM {DISTINCT_REQUESTS} r LEFT JOIN partners p ON p.partner_id = r.workshop_id
WHERE r.workshop_id IS NOT NULL GROUP BY 1, 2
"""


def supervisor_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Each supervisor's requests, unnumbered reports, photo coverage and amounts."""
    t = Tables(spark, folder)
    supervised = t.distinct_where("requests", F.col("supervisor_id").isNotNull())
    return A.supervisor_workload(supervised, t.evidence, t.employees)


SUPERVISOR_WORKLOAD_SQL = f"""
SELECT r.supervisor_id, any_value(e.name) AS supervisor_name, count(*) AS n_requests,
  count(*) FILTER (WHERE r.report_number IS NULL OR r.report_number IN ('', '/')) AS n_unnumbered,
  count(*) FILTER (WHERE r.request_id NOT IN (SELECT request_id FROM evidence)) AS n_without_evidence,
  CAST(coalesce(sum(r.charge_amount), 0) AS DECIMAL(28,2)) AS gross_total
FROM {DISTINCT_REQUESTS} r LEFT JOIN employees e ON e.employee_id = r.supervisor_id
WHERE r.supervisor_id IS NOT NULL GROUP BY r.supervisor_id
"""


def net_by_month_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Gross and net damage charges per currency and month."""
    return A.net_by_month_currency(_netted_billable(Tables(spark, folder)))


NET_BY_MONTH_CURRENCY_SQL = f"""
SELECT r.currency_id, strftime(r.create_ts, '%Y-%m') AS month, count(*) AS n_requests,
  CAST(sum(n.gross) AS DECIMAL(28,2)) AS gross_total, CAST(sum(n.net) AS DECIMAL(28,2)) AS net_total,
  CAST(sum(n.gross) - sum(n.net) AS DECIMAL(28,2)) AS tax_total
FROM {DISTINCT_REQUESTS} r JOIN {NET_CHARGE} n USING (request_id)
WHERE r.rental_line_id IS NOT NULL GROUP BY 1, 2
"""


def top_workshops_by_net(spark: SparkSession, folder: str) -> DataFrame:
    """The ten workshops with the largest net damage charges."""
    t = Tables(spark, folder)
    return A.top_workshops_by_net(_netted_billable(t), t.partners)


TOP_WORKSHOPS_BY_NET_SQL = f"""
WITH w AS (SELECT r.workshop_id, count(*) AS n_requests, CAST(sum(n.net) AS DECIMAL(28,2)) AS net_total
           FROM {DISTINCT_REQUESTS} r JOIN {NET_CHARGE} n USING (request_id)
           WHERE r.rental_line_id IS NOT NULL AND r.workshop_id IS NOT NULL GROUP BY r.workshop_id),
k AS (SELECT *, row_number() OVER (ORDER BY net_total DESC, workshop_id) AS rank FROM w)
SELECT CAST(rank AS INTEGER) AS rank, k.workshop_id, p.name AS workshop_name, n_requests, net_total
FROM k LEFT JOIN partners p ON p.partner_id = k.workshop_id WHERE rank <= 10
"""


def vehicle_repair_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each vehicle's maintenance history."""
    t = Tables(spark, folder)
    return A.vehicle_repair_history(t.distinct_where("requests", F.col("vehicle_id").isNotNull()), t.vehicles)


_FLAG_SUM = " + ".join(
    f"CAST(coalesce({c}, false) AS INTEGER)"
    for c in [
        "eval_engine", "eval_steering", "eval_suspension", "eval_tires",
        "eval_transmission", "eval_electrical", "eval_brakes", "eval_chassis",
    ]
)

VEHICLE_REPAIR_HISTORY_SQL = f"""
SELECT r.vehicle_id, any_value(v.license_plate) AS license_plate, count(*) AS n_requests,
  min(r.create_ts) AS first_ts, max(r.create_ts) AS last_ts,
  CAST(coalesce(sum(r.charge_amount), 0) AS DECIMAL(28,2)) AS gross_total, sum({_FLAG_SUM}) AS n_flags
FROM {DISTINCT_REQUESTS} r LEFT JOIN vehicles v USING (vehicle_id)
WHERE r.vehicle_id IS NOT NULL GROUP BY r.vehicle_id
"""


def repeat_repairs_30d(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles back in maintenance within 30 days of their previous request."""
    t = Tables(spark, folder)
    return A.repeat_repairs(t.distinct_where("requests", F.col("vehicle_id").isNotNull()))


REPEAT_REPAIRS_30D_SQL = f"""
WITH o AS (SELECT request_id, vehicle_id, create_ts,
             lag(request_id) OVER (PARTITION BY vehicle_id ORDER BY create_ts, request_id) AS prev_id,
             lag(create_ts) OVER (PARTITION BY vehicle_id ORDER BY create_ts, request_id) AS prev_ts
           FROM {DISTINCT_REQUESTS} WHERE vehicle_id IS NOT NULL)
SELECT request_id, vehicle_id, prev_id AS previous_request_id,
       epoch_us(create_ts - prev_ts) / 1e6 / 86400 AS gap_days
FROM o WHERE prev_id IS NOT NULL AND epoch_us(create_ts - prev_ts) < CAST(2592000 AS BIGINT) * 1000000
"""


def systems_failure_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """How often each evaluated system is flagged, per vehicle model."""
    t = Tables(spark, folder)
    return A.systems_failure_by_model(t.requests, t.vehicles)


SYSTEMS_FAILURE_BY_MODEL_SQL = " UNION ALL ".join(
    f"""SELECT v.model_id, '{name}' AS system, count(*) AS n_requests,
  count(*) FILTER (WHERE coalesce(r.{col}, false)) AS n_flagged,
  count(*) FILTER (WHERE coalesce(r.{col}, false)) / count(*) AS share
FROM {DISTINCT_REQUESTS} r JOIN vehicles v USING (vehicle_id) GROUP BY v.model_id"""
    for col, name in [
        ("eval_engine", "engine"), ("eval_steering", "steering"), ("eval_suspension", "suspension"),
        ("eval_tires", "tires"), ("eval_transmission", "transmission"), ("eval_electrical", "electrical"),
        ("eval_brakes", "brakes"), ("eval_chassis", "chassis"),
    ]
)


def evidence_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How complete and usable each request's photo evidence is."""
    t = Tables(spark, folder)
    return A.evidence_coverage(t.requests, E.photo_facts(t.raw("evidence")))


EVIDENCE_COVERAGE_SQL = f"""
WITH e AS (SELECT e.request_id, e.evidence_id, e.image, e.name, p.mime, p.oversize
           FROM {DISTINCT_EVIDENCE} e LEFT JOIN {_PROFILE} p USING (evidence_id))
SELECT r.request_id, count(e.evidence_id) AS n_evidence,
  count(*) FILTER (WHERE e.image IS NOT NULL AND octet_length(e.image) > 0) AS n_with_image,
  count(e.mime) AS n_recognised, count(*) FILTER (WHERE e.oversize) AS n_oversize,
  count(*) FILTER (WHERE e.evidence_id IS NOT NULL AND (e.name IS NULL OR e.name = '')) AS n_untitled
FROM (SELECT DISTINCT request_id FROM requests) r LEFT JOIN e USING (request_id) GROUP BY r.request_id
"""


def oversize_photo_share_by_workshop(spark: SparkSession, folder: str) -> DataFrame:
    """Share of photos beyond the 1920-pixel bound, per workshop."""
    t = Tables(spark, folder)
    return A.oversize_photo_share_by_workshop(t.requests, E.photo_facts(t.raw("evidence")))


OVERSIZE_PHOTO_SHARE_BY_WORKSHOP_SQL = f"""
SELECT r.workshop_id, count(*) AS n_sized, count(*) FILTER (WHERE p.oversize) AS n_oversize,
       count(*) FILTER (WHERE p.oversize) / count(*) AS share
FROM {_PROFILE} p JOIN {DISTINCT_REQUESTS} r USING (request_id)
WHERE r.workshop_id IS NOT NULL AND p.width IS NOT NULL AND p.height IS NOT NULL
GROUP BY r.workshop_id
"""


def duplicate_photos(spark: SparkSession, folder: str) -> DataFrame:
    """Photos uploaded more than once to the same request with identical bytes."""
    return A.duplicate_photos(E.photo_facts(Tables(spark, folder).raw("evidence")))


DUPLICATE_PHOTOS_SQL = f"""
SELECT request_id, md5(image) AS image_md5, count(*) AS n_copies, list_sort(list(evidence_id)) AS evidence_ids
FROM {DISTINCT_EVIDENCE} WHERE image IS NOT NULL AND octet_length(image) > 0
GROUP BY request_id, image HAVING count(*) >= 2
"""


def top_photo_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty requests with the most photo evidence."""
    return A.top_photo_requests(E.photo_facts(Tables(spark, folder).raw("evidence")))


TOP_PHOTO_REQUESTS_SQL = f"""
WITH c AS (SELECT request_id, count(*) AS n_evidence, CAST(sum(coalesce(octet_length(image), 0)) AS BIGINT) AS total_bytes
           FROM {DISTINCT_EVIDENCE} GROUP BY request_id)
SELECT CAST(row_number() OVER (ORDER BY n_evidence DESC, request_id) AS INTEGER) AS rank, request_id, n_evidence,
       total_bytes
FROM c ORDER BY n_evidence DESC, request_id LIMIT 20
"""


def request_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of requests with identical content under different ids."""
    return A.request_copies(Tables(spark, folder).raw("requests"))


REQUEST_COPIES_SQL = f"""
SELECT min(request_id) AS original_id, count(*) AS n_requests, list_sort(list(request_id)) AS request_ids
FROM {DISTINCT_REQUESTS}
GROUP BY {", ".join(f.name for f in REQUESTS.fields if f.name not in A.COPY_EXCLUDED)} HAVING count(*) >= 2
"""


def requests_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and damage amounts per country of the attending city."""
    t = Tables(spark, folder)
    return A.requests_by_country(t.requests, t.cities)


REQUESTS_BY_COUNTRY_SQL = f"""
SELECT upper({strip_sql('c.country_code')}) AS country_code, count(*) AS n_requests,
       count(DISTINCT r.city_id) AS n_cities, CAST(coalesce(sum(r.charge_amount), 0) AS DECIMAL(28,2)) AS gross_total
FROM {DISTINCT_REQUESTS} r LEFT JOIN cities c ON c.city_id = r.city_id GROUP BY 1
"""


def partner_top_parent(spark: SparkSession, folder: str) -> DataFrame:
    """Each partner's top ancestor, depth, and whether its chain loops."""
    return A.partner_top_parent(Tables(spark, folder).partners)


PARTNER_TOP_PARENT_SQL = """
WITH RECURSIVE walk(partner_id, node, depth, path) AS (
  SELECT partner_id, partner_id, 0, [partner_id] FROM partners
  UNION ALL
  SELECT w.partner_id, p.parent_id, w.depth + 1, list_append(w.path, p.parent_id)
  FROM walk w JOIN partners p ON p.partner_id = w.node
  WHERE p.parent_id IS NOT NULL AND p.parent_id IN (SELECT partner_id FROM partners)
    AND NOT list_contains(w.path, p.parent_id)),
last AS (SELECT partner_id, arg_max(node, depth) AS node, max(depth) AS depth FROM walk GROUP BY partner_id),
ends AS (SELECT l.*, p.parent_id IS NOT NULL AND p.parent_id IN (SELECT partner_id FROM partners) AS loops
         FROM last l JOIN partners p ON p.partner_id = l.node)
SELECT partner_id, CASE WHEN loops THEN NULL ELSE node END AS root_id,
       CAST(CASE WHEN loops THEN NULL ELSE depth END AS INTEGER) AS depth, loops AS in_cycle
FROM ends
"""


def approx_distinct_vehicles_by_workshop(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct vehicles serviced per workshop."""
    t = Tables(spark, folder)
    both = F.col("workshop_id").isNotNull() & F.col("vehicle_id").isNotNull()
    return A.approx_distinct_vehicles_by_workshop(t.distinct_where("requests", both))


def charge_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles, median and 99th percentile of amounts per currency."""
    t = Tables(spark, folder)
    priced = F.col("charge_amount").isNotNull() & F.col("currency_id").isNotNull()
    return A.charge_amount_quantiles(t.distinct_where("requests", priced))
