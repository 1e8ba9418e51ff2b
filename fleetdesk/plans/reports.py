"""Queries for the desk's screens, the photo evidence and the technical
report sections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetdesk.operators import desk, evidence as E, report as R
from fleetdesk.operators.thumbnails import thumbnails
from fleetdesk.plans import params
from fleetdesk.plans.sqlparts import DISTINCT_EVIDENCE, DISTINCT_REQUESTS
from fleetdesk.sources.tables import Tables


def evidence_jpeg_size(spark: SparkSession, folder: str) -> DataFrame:
    """Size of each JPEG photo and its fit within the bound."""
    return E.jpeg_sizes(Tables(spark, folder).raw("evidence"))


def evidence_thumbnails(spark: SparkSession, folder: str) -> DataFrame:
    """PNG photos beyond the bound, shrunk to their fitted size."""
    return thumbnails(Tables(spark, folder).photo_files)


def workshop_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Partners that may be assigned as a request's workshop."""
    return desk.workshop_candidates(Tables(spark, folder).partners)


WORKSHOP_CANDIDATES_SQL = (
    "SELECT partner_id, name FROM partners WHERE company_type = 'company' AND parent_id IS NULL"
)


def city_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Cities of the desk's country (code PE)."""
    return desk.city_candidates(Tables(spark, folder).cities)


CITY_CANDIDATES_SQL = "SELECT city_id, name FROM cities WHERE country_code = 'PE'"


def request_list(spark: SparkSession, folder: str) -> DataFrame:
    """Requests with the names of their staff, workshop and city."""
    t = Tables(spark, folder)
    return desk.request_list(t.requests, t.employees, t.partners, t.cities)


REQUEST_LIST_SQL = f"""
SELECT r.request_id, r.name, r.schedule_ts, re.name AS responsible_name, se.name AS supervisor_name,
       w.name AS workshop_name, c.name AS city_name, r.responsible_id IS NOT NULL AS has_responsible
FROM {DISTINCT_REQUESTS} r
LEFT JOIN employees re ON re.employee_id = r.responsible_id
LEFT JOIN employees se ON se.employee_id = r.supervisor_id
LEFT JOIN partners w ON w.partner_id = r.workshop_id
LEFT JOIN cities c ON c.city_id = r.city_id
"""


def signoff(spark: SparkSession, folder: str) -> DataFrame:
    """The report's sign-off names and signature."""
    t = Tables(spark, folder)
    return desk.signoff(t.requests, t.employees)


_SIGNOFF = f"""(SELECT r.request_id,
  CASE WHEN r.supervisor_id IS NOT NULL AND r.responsible_id IS NOT NULL THEN nullif(se.name, '') END AS supervisor_name,
  CASE WHEN r.supervisor_id IS NOT NULL AND r.responsible_id IS NOT NULL THEN nullif(re.name, '') END AS responsible_name,
  CASE WHEN r.supervisor_id IS NOT NULL AND r.responsible_id IS NOT NULL THEN nullif(se.signature_html, '') END
    AS signature_html
FROM {DISTINCT_REQUESTS} r
LEFT JOIN employees se ON se.employee_id = r.supervisor_id
LEFT JOIN employees re ON re.employee_id = r.responsible_id)"""

SIGNOFF_SQL = f"SELECT * FROM {_SIGNOFF}"

_ADDRESSEE = f"""(SELECT r.request_id,
  CASE WHEN r.order_id IS NOT NULL THEN coalesce(p.name, '') ELSE '' END AS addressee
FROM {DISTINCT_REQUESTS} r LEFT JOIN partners p ON p.partner_id = r.order_partner_id)"""


def report_header(spark: SparkSession, folder: str) -> DataFrame:
    """Section 1 of each technical report."""
    t = Tables(spark, folder)
    return R.report_header(t.requests, t.employees, t.partners, params.AS_OF)


REPORT_HEADER_SQL = f"""
SELECT r.request_id, 'INFORME TÉCNICO ' || coalesce(r.report_number, '') AS title, coalesce(r.team_name, '') AS team,
       strftime(coalesce(r.schedule_ts, TIMESTAMP '{params.AS_OF.isoformat(sep=' ')}'), '%d/%m/%Y') AS repair_date,
       coalesce(s.supervisor_name, '') AS supervisor, coalesce(s.responsible_name, '') AS evaluator, a.addressee
FROM {DISTINCT_REQUESTS} r JOIN {_SIGNOFF} s USING (request_id) JOIN {_ADDRESSEE} a USING (request_id)
"""


def asset_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Section 2: the vehicle or equipment of each request."""
    t = Tables(spark, folder)
    return R.asset_profile(t.requests, t.vehicles, t.equipment)


# DuckDB prints doubles in their shortest round-trip form, as the report does.
ASSET_PROFILE_SQL = f"""
SELECT r.request_id,
  CASE WHEN r.vehicle_id IS NOT NULL THEN 'vehicle' ELSE 'equipment' END AS kind,
  coalesce(CASE WHEN r.vehicle_id IS NOT NULL THEN v.category_name ELSE e.name END, '') AS unit,
  coalesce(CASE WHEN r.vehicle_id IS NOT NULL THEN v.model_name ELSE e.model END, '') AS model,
  coalesce(CASE WHEN r.vehicle_id IS NOT NULL THEN v.brand_name ELSE e.brand_name END, '') AS brand,
  coalesce(CASE WHEN r.vehicle_id IS NOT NULL THEN v.license_plate ELSE e.serial_no END, '') AS serial,
  CASE WHEN r.vehicle_id IS NOT NULL THEN coalesce(nullif(v.model_year, ''), nullif(v.year, ''), '') ELSE '' END AS year,
  CASE WHEN r.vehicle_id IS NULL OR r.last_odometer IS NULL OR r.last_odometer = 0 THEN ''
       ELSE CAST(r.last_odometer AS VARCHAR) END AS odometer
FROM {DISTINCT_REQUESTS} r
LEFT JOIN vehicles v ON v.vehicle_id = r.vehicle_id
LEFT JOIN equipment e ON e.equipment_id = r.equipment_id
"""


def charge_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Section 8: what the client pays, with the gross amount."""
    t = Tables(spark, folder)
    return R.charge_statement(t.requests, t.partners, t.currencies)


CHARGE_STATEMENT_SQL = f"""
SELECT r.request_id, a.addressee AS client, coalesce(c.symbol, '') AS symbol, r.charge_amount AS gross,
  'El cliente ' || a.addressee || ' asume el pago de ' || coalesce(c.symbol, '') || ' ' ||
  coalesce(CAST(CAST(r.charge_amount AS DOUBLE) AS VARCHAR), '') AS statement
FROM {DISTINCT_REQUESTS} r JOIN {_ADDRESSEE} a USING (request_id)
LEFT JOIN currencies c ON c.currency_id = r.currency_id
"""


def systems_checklist(spark: SparkSession, folder: str) -> DataFrame:
    """The eight evaluated-system flags of each request as checklist rows."""
    return R.systems_checklist(Tables(spark, folder).requests)


SYSTEMS_CHECKLIST_SQL = " UNION ALL ".join(
    f"SELECT request_id, {i + 1} AS position, '{label}' AS system, "
    f"CASE WHEN coalesce({col}, false) THEN 'X' ELSE '' END AS mark FROM {DISTINCT_REQUESTS}"
    for i, (col, label, _) in enumerate(R.SYSTEMS)
)


def report_sections(spark: SparkSession, folder: str) -> DataFrame:
    """The five narrative blocks of each report."""
    return R.report_sections(Tables(spark, folder).requests)


def _section_sql(section: str, src: str, raw: bool, empty: str) -> str:
    present = f"({src} IS NOT NULL AND {src} <> '')"
    escaped = (
        f"replace(replace(replace(replace(replace({src}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), "
        f"'\"', '&#34;'), '''', '&#39;')"
    )
    body = src if raw else escaped
    empty_body = "''" if empty == "blank_box" else "NULL"
    state = "'raw'" if raw else "'escaped'"
    return (
        f"SELECT request_id, '{section}' AS section, CASE WHEN {present} THEN {body} ELSE {empty_body} END AS body, "
        f"CASE WHEN {present} THEN {state} ELSE '{empty}' END AS state FROM {DISTINCT_REQUESTS}"
    )


REPORT_SECTIONS_SQL = " UNION ALL ".join(_section_sql(*n) for n in R.NARRATIVE)


def report_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The report file each request would print, with evidence count and kind."""
    t = Tables(spark, folder)
    return R.report_manifest(t.requests, t.evidence)


REPORT_MANIFEST_SQL = f"""
SELECT r.request_id, 'Informe Tecnico - ' || coalesce(nullif(r.report_number, ''), r.name) AS file_name,
  (SELECT count(*) FROM {DISTINCT_EVIDENCE} e WHERE e.request_id = r.request_id) AS n_evidence,
  CASE WHEN r.vehicle_id IS NOT NULL THEN 'vehicle' ELSE 'equipment' END AS kind
FROM {DISTINCT_REQUESTS} r
"""


def evidence_intake_result(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct evidence with default order and the parent check (not written)."""
    t = Tables(spark, folder)
    return E.evidence_intake(t.evidence, t.requests).select(
        "evidence_id", "request_id", "sequence", "name", "description", "image", "is_valid"
    )


EVIDENCE_INTAKE_SQL = f"""
SELECT evidence_id, request_id, coalesce(sequence, 10) AS sequence, name, description, image,
       request_id IN (SELECT request_id FROM requests) AS is_valid
FROM {DISTINCT_EVIDENCE}
"""


def evidence_collect(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's photos in report order with their count."""
    t = Tables(spark, folder)
    return E.evidence_collect(t.requests, t.evidence)


EVIDENCE_COLLECT_SQL = f"""
SELECT r.request_id, count(e.evidence_id) AS n_evidence,
  coalesce(list(e.evidence_id ORDER BY coalesce(e.sequence, 10), e.evidence_id) FILTER (WHERE e.evidence_id IS NOT NULL),
           []::BIGINT[]) AS evidence_ids
FROM (SELECT DISTINCT request_id FROM requests) r LEFT JOIN {DISTINCT_EVIDENCE} e USING (request_id)
GROUP BY r.request_id
"""


def evidence_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's ordered photos two per row."""
    t = Tables(spark, folder)
    return E.evidence_grid(t.evidence, t.requests)


EVIDENCE_GRID_SQL = f"""
WITH o AS (SELECT request_id, evidence_id, coalesce(name, '') AS title,
             row_number() OVER (PARTITION BY request_id ORDER BY coalesce(sequence, 10), evidence_id) AS pos
           FROM {DISTINCT_EVIDENCE} WHERE request_id IN (SELECT request_id FROM requests))
SELECT l.request_id, CAST((l.pos + 1) // 2 AS INTEGER) AS grid_row, l.evidence_id AS left_evidence_id,
       l.title AS left_title, r.evidence_id AS right_evidence_id, r.title AS right_title
FROM o l LEFT JOIN o r ON r.request_id = l.request_id AND r.pos = l.pos + 1
WHERE l.pos % 2 = 1
"""


def evidence_image_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each photo's format and size against the 1920-pixel bound, and its data URI."""
    return E.image_profile(Tables(spark, folder).evidence)


_PROFILE = f"""(
WITH e AS (SELECT evidence_id, request_id, image, hex(image[1:24]) AS h FROM {DISTINCT_EVIDENCE} WHERE image IS NOT NULL),
k AS (SELECT *, CASE WHEN starts_with(h, '89504E470D0A1A0A') THEN 'image/png'
                     WHEN starts_with(h, 'FFD8FF') THEN 'image/jpeg'
                     WHEN starts_with(h, '474946383761') OR starts_with(h, '474946383961') THEN 'image/gif' END AS mime
      FROM e),
s AS (SELECT *,
  CASE WHEN mime = 'image/png' AND length(h) >= 48 THEN CAST(('0x' || h[33:40])::UBIGINT AS BIGINT)
       WHEN mime = 'image/gif' AND length(h) >= 20 THEN CAST(('0x' || h[15:16] || h[13:14])::UBIGINT AS BIGINT) END AS w,
  CASE WHEN mime = 'image/png' AND length(h) >= 48 THEN CAST(('0x' || h[41:48])::UBIGINT AS BIGINT)
       WHEN mime = 'image/gif' AND length(h) >= 20 THEN CAST(('0x' || h[19:20] || h[17:18])::UBIGINT AS BIGINT) END AS hgt
  FROM k)
SELECT evidence_id, request_id, image, mime, CAST(w AS INTEGER) AS width, CAST(hgt AS INTEGER) AS height,
  w > 1920 OR hgt > 1920 AS oversize,
  CAST(CASE WHEN w > 1920 OR hgt > 1920 THEN greatest(1, w * 1920 // greatest(w, hgt)) ELSE w END AS INTEGER) AS fit_width,
  CAST(CASE WHEN w > 1920 OR hgt > 1920 THEN greatest(1, hgt * 1920 // greatest(w, hgt)) ELSE hgt END AS INTEGER)
    AS fit_height,
  CASE WHEN mime IS NOT NULL THEN 'data:' || mime || ';base64,' || to_base64(image) END AS data_uri
FROM s)"""

EVIDENCE_IMAGE_PROFILE_SQL = (
    f"SELECT evidence_id, mime, width, height, oversize, fit_width, fit_height, data_uri FROM {_PROFILE}"
)


def evidence_cascade_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Evidence without the photos of deleted requests."""
    t = Tables(spark, folder)
    deleted = t.requests.filter(F.col("request_id") % params.DELETE_EVERY == 0)
    return E.cascade_delete(t.evidence, deleted)


EVIDENCE_CASCADE_DELETE_SQL = f"""
SELECT * FROM {DISTINCT_EVIDENCE}
WHERE request_id NOT IN (SELECT request_id FROM requests WHERE request_id % {params.DELETE_EVERY} = 0)
"""
