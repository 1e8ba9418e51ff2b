"""Queries on customers, rentals and the links between the desk's exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetdesk.operators import analytics as A, rentals as L
from fleetdesk.plans import params
from fleetdesk.plans.analytics import PARTNER_TOP_PARENT_SQL
from fleetdesk.plans.sqlparts import DISTINCT_REQUESTS
from fleetdesk.sources import schemas
from fleetdesk.sources.tables import Tables


def customer_charge_statement(spark: SparkSession, folder: str) -> DataFrame:
    """What each commercial customer was charged per month and currency, with a running total."""
    t = Tables(spark, folder)
    return L.customer_charge_statement(t.rental_charges, t.rental_lines, A.partner_top_parent(t.partners))


CUSTOMER_CHARGE_STATEMENT_SQL = f"""
WITH roots AS ({PARTNER_TOP_PARENT_SQL}),
c AS (SELECT coalesce(r.root_id, l.partner_id) AS customer_id, l.service_currency_id AS currency_id,
             strftime(c.charge_date, '%Y-%m') AS month, c.request_id, coalesce(c.amount, 0) AS amount
      FROM rental_charges c JOIN rental_lines l USING (rental_line_id) LEFT JOIN roots r ON r.partner_id = l.partner_id),
m AS (SELECT customer_id, currency_id, month, count(*) AS n_charges,
             sum(CASE WHEN request_id IS NULL THEN 0 ELSE amount END) AS damage_total,
             sum(CASE WHEN request_id IS NULL THEN amount ELSE 0 END) AS other_total
      FROM c GROUP BY ALL)
SELECT *, sum(damage_total + other_total) OVER (PARTITION BY customer_id, currency_id ORDER BY month NULLS FIRST)
          AS running_total FROM m
"""


def vehicle_use_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """How many days each vehicle was rented or double-booked per month, and how often it needed
    maintenance, also while rented."""
    t = Tables(spark, folder)
    return L.vehicle_use_monthly(t.rental_lines, t.requests, params.RENTED_UNTIL)


VEHICLE_USE_MONTHLY_SQL = f"""
WITH d AS (SELECT vehicle_id, CAST(unnest(generate_series(CAST(start_date AS TIMESTAMP),
             CAST(coalesce(end_date, DATE '{params.RENTED_UNTIL}') AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day FROM rental_lines),
rented AS (SELECT vehicle_id, day, count(*) AS n FROM d WHERE vehicle_id IS NOT NULL GROUP BY ALL),
months AS (SELECT vehicle_id, strftime(day, '%Y-%m') AS month, count(*) AS days, count(*) FILTER (n > 1) AS over
           FROM rented GROUP BY ALL),
created AS (SELECT r.vehicle_id, strftime(create_ts, '%Y-%m') AS month, count(*) AS n, count(w.day) AS n_rented
            FROM {DISTINCT_REQUESTS} r LEFT JOIN rented w ON w.vehicle_id = r.vehicle_id AND w.day = CAST(r.create_ts AS DATE)
            WHERE r.vehicle_id IS NOT NULL AND r.create_ts IS NOT NULL GROUP BY ALL)
SELECT vehicle_id, month, coalesce(days, 0), coalesce(over, 0), coalesce(n, 0), coalesce(n_rented, 0)
FROM months FULL JOIN created USING (vehicle_id, month)
"""


def unbilled_rental_damage(spark: SparkSession, folder: str) -> DataFrame:
    """Damage nobody billed although the vehicle was rented out that day, with the line to charge."""
    t = Tables(spark, folder)
    return L.unbilled_rental_damage(t.requests, t.rental_lines, t.rental_charges)


UNBILLED_RENTAL_DAMAGE_SQL = f"""
SELECT r.request_id, l.rental_line_id, l.partner_id, CAST(r.create_ts AS DATE) AS day, r.charge_amount, r.currency_id,
       count(*) OVER (PARTITION BY r.request_id) AS n_lines
FROM {DISTINCT_REQUESTS} r JOIN rental_lines l ON l.vehicle_id = r.vehicle_id
  AND CAST(r.create_ts AS DATE) BETWEEN l.start_date AND coalesce(l.end_date, DATE '9999-12-31')
WHERE r.charge_amount > 0 AND r.rental_line_id IS NULL
  AND NOT EXISTS (SELECT 1 FROM rental_charges c WHERE c.request_id = r.request_id)
"""


def dangling_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every id in the exports that points at a missing row."""
    return L.dangling_links(Tables(spark, folder))


def _dangling_sql(source: str, column: str, target: str) -> str:
    value = f"unnest({column})" if column == "request_ids" else column
    key = schemas.TABLES[source][1]
    return (
        f"SELECT '{source}' AS source_table, '{column}' AS source_column, id AS missing_id, count(*) AS n_rows "
        f"FROM (SELECT DISTINCT {key} AS k, {value} AS id FROM {source}) "
        f"WHERE id IS NOT NULL AND id NOT IN (SELECT {schemas.TABLES[target][1]} FROM {target}) GROUP BY id"
    )


DANGLING_LINKS_SQL = " UNION ALL ".join(
    _dangling_sql(source, column, target) for source, columns in L.LINKS.items() for column, target in columns.items()
)
