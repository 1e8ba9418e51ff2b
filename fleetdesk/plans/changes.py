"""Queries over the request change table: patch states, number backfill,
billing triggers, the audit trail, history snapshots and change statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetdesk.functions import expressions as X
from fleetdesk.operators import changes as C
from fleetdesk.plans import params
from fleetdesk.plans.sqlparts import DISTINCT_CHANGES, DISTINCT_REQUESTS
from fleetdesk.sources.schemas import PATCHABLE_FIELDS
from fleetdesk.sources.tables import Tables


def request_patch(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's settable values right after every change touching it."""
    t = Tables(spark, folder)
    return C.request_patch(t.requests, t.request_changes)


def _pairs_sql(extra: str = "") -> str:
    return f"""
ch AS (SELECT * FROM {DISTINCT_CHANGES} {extra}),
base AS (SELECT DISTINCT request_id, {", ".join(PATCHABLE_FIELDS)} FROM {DISTINCT_REQUESTS}),
pairs AS (SELECT DISTINCT c.change_id, u.rid AS request_id FROM ch c CROSS JOIN UNNEST(c.request_ids) AS u(rid)),
ev AS (SELECT p.change_id, p.request_id, c.changed_fields, c.ts,
         {", ".join(f"c.{f} AS v_{f}" for f in PATCHABLE_FIELDS)},
         {", ".join(f"b.{f} AS base_{f}" for f in PATCHABLE_FIELDS)}
       FROM pairs p JOIN ch c USING (change_id) JOIN base b USING (request_id))"""


def _after_sql(f: str, frame: str = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW") -> str:
    s = (
        f"last_value(CASE WHEN list_contains(changed_fields, '{f}') THEN struct_pack(v := v_{f}) END IGNORE NULLS) "
        f"OVER (PARTITION BY request_id ORDER BY change_id {frame})"
    )
    return f"CASE WHEN ({s}) IS NULL THEN base_{f} ELSE ({s}).v END"


REQUEST_PATCH_SQL = f"""
WITH {_pairs_sql()}
SELECT change_id, request_id, {", ".join(f"{_after_sql(f)} AS {f}" for f in PATCHABLE_FIELDS)} FROM ev
"""


def number_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers given to touched requests that still lack one after a change."""
    t = Tables(spark, folder)
    pairs = C.touches(t.request_changes, t.requests, first_touch=True)
    return C.backfill_events(pairs, params.NEXT_NUMBER, params.TZ).select("change_id", "request_id", "report_number")


_BACKFILL_EVENTS = f"""{_pairs_sql()},
firsts AS (SELECT request_id, min(change_id) AS first_touch FROM ev GROUP BY request_id),
events AS (SELECT ev.change_id, ev.request_id, ev.ts FROM ev JOIN firsts USING (request_id)
  WHERE (list_contains(changed_fields, 'report_number') AND (v_report_number IS NULL OR v_report_number IN ('', '/')))
     OR (NOT list_contains(changed_fields, 'report_number') AND ev.change_id = firsts.first_touch
         AND (base_report_number IS NULL OR base_report_number IN ('', '/')))),
numbered AS (SELECT change_id, request_id,
   printf('ITM%08d-%d', {params.NEXT_NUMBER - 1} + row_number() OVER (ORDER BY change_id, request_id),
          year(timezone('{params.TZ}', timezone('UTC', ts)))) AS report_number FROM events)"""

NUMBER_BACKFILL_SQL = f"WITH {_BACKFILL_EVENTS} SELECT * FROM numbered"


def request_snapshot_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Every request's settable values as of the history instant."""
    t = Tables(spark, folder)
    before = t.distinct_where("request_changes", F.col("ts") < X.instant(params.SNAPSHOT_AT))
    return C.snapshot_as_of(t.requests, before, params.SNAPSHOT_AT).select("request_id", *PATCHABLE_FIELDS)


def _final_sql(f: str, setter: str) -> str:
    s = f"arg_max({setter}, change_id) FILTER (WHERE ({setter}) IS NOT NULL)"
    return f"{s} AS last_{f}"


def _snapshot_sql(where: str) -> str:
    lasts = ", ".join(
        _final_sql(f, f"CASE WHEN list_contains(changed_fields, '{f}') THEN struct_pack(v := v_{f}) END")
        for f in PATCHABLE_FIELDS
    )
    cols = ", ".join(f"CASE WHEN l.last_{f} IS NULL THEN b.{f} ELSE l.last_{f}.v END AS {f}" for f in PATCHABLE_FIELDS)
    return f"""
WITH {_pairs_sql(where)},
lasts AS (SELECT request_id, {lasts} FROM ev GROUP BY request_id)
SELECT b.request_id, {cols} FROM base b LEFT JOIN lasts l USING (request_id)
"""


REQUEST_SNAPSHOT_AS_OF_SQL = _snapshot_sql(
    f"WHERE ts < TIMESTAMP '{params.SNAPSHOT_AT.isoformat(sep=' ')}'"
)


def request_update_batch_result(spark: SparkSession, folder: str) -> DataFrame:
    """The request snapshot after all changes with number backfill (not written)."""
    t = Tables(spark, folder)
    new, _, _ = C.update_batch(t.requests, t.request_changes, params.NEXT_NUMBER, params.TZ)
    return new.select("request_id", *PATCHABLE_FIELDS)


def sync_triggers(spark: SparkSession, folder: str) -> DataFrame:
    """Which changes re-bill which requests, and whether only through backfill."""
    t = Tables(spark, folder)
    _, _, marked = C.update_batch(t.requests, t.request_changes, params.NEXT_NUMBER, params.TZ)
    return C.sync_triggers(marked).select("change_id", "request_id", "backfilled")


SYNC_TRIGGERS_SQL = f"""
WITH {_BACKFILL_EVENTS},
bf AS (SELECT DISTINCT change_id FROM events),
named AS (SELECT change_id, request_id,
   list_has_any(changed_fields, ['charge_amount', 'charge_currency_id', 'report_number']) AS n FROM ev)
SELECT change_id, request_id, NOT n AS backfilled FROM named
WHERE n OR change_id IN (SELECT change_id FROM bf)
"""


def field_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """The audit trail of the five tracked request fields."""
    t = Tables(spark, folder)
    return C.field_change_log(t.requests, t.request_changes)


def _log_sql() -> str:
    parts = []
    for f in C.TRACKED_FIELDS:
        before = _after_sql(f, "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING")
        after = _after_sql(f)
        text = (lambda e: f"CAST(CAST({e} AS DECIMAL(18,2)) AS VARCHAR)") if f == "charge_amount" else (
            lambda e: f"CAST({e} AS VARCHAR)"
        )
        parts.append(
            f"SELECT request_id, change_id, '{f}' AS field, {text(before)} AS old_value, {text(after)} AS new_value, "
            f"({before}) IS DISTINCT FROM ({after}) AS changed FROM ev"
        )
    return f"WITH {_pairs_sql()}, log AS ({' UNION ALL '.join(parts)}) " \
        "SELECT request_id, change_id, field, old_value, new_value FROM log WHERE changed"


FIELD_CHANGE_LOG_SQL = _log_sql()


def change_stream_ingest_result(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct change with its request count, fields and validity."""
    return C.ingest_changes(Tables(spark, folder).request_changes)


CHANGE_STREAM_INGEST_SQL = f"""
SELECT change_id, ts, CAST(len(list_distinct(request_ids)) AS INTEGER) AS n_requests,
       list_sort(list_distinct(changed_fields)) AS fields,
       len(request_ids) > 0 AND len(changed_fields) > 0 AS valid
FROM {DISTINCT_CHANGES}
"""


def late_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Changes time-stamped before a change that precedes them in call order."""
    return C.late_changes(Tables(spark, folder).request_changes)


LATE_CHANGE_REPORT_SQL = f"""
WITH m AS (SELECT change_id, ts, max(ts) OVER (ORDER BY change_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS prior_max_ts FROM {DISTINCT_CHANGES})
SELECT change_id, ts, prior_max_ts, CAST(floor(epoch_us(prior_max_ts - ts) / 1000000) AS BIGINT) AS lateness_seconds
FROM m WHERE ts < prior_max_ts
"""


def changes_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Request updates per hour, with touches and billing-field changes."""
    return C.changes_per_hour(Tables(spark, folder).request_changes)


CHANGES_PER_HOUR_SQL = f"""
SELECT date_trunc('hour', ts) AS window_start, count(*) AS n_changes,
       sum(len(list_distinct(request_ids))) AS n_touches,
       sum(CAST(list_has_any(changed_fields, ['charge_amount', 'charge_currency_id', 'report_number']) AS INTEGER))
         AS n_billing
FROM {DISTINCT_CHANGES} GROUP BY 1
"""


def change_field_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """How often each field name is set by update calls."""
    return C.change_field_frequency(Tables(spark, folder).request_changes)


CHANGE_FIELD_FREQUENCY_SQL = f"""
SELECT f AS field, count(*) AS n_changes, sum(n) AS n_requests FROM (
  SELECT change_id, UNNEST(list_distinct(changed_fields)) AS f, len(list_distinct(request_ids)) AS n
  FROM {DISTINCT_CHANGES}) GROUP BY f
"""
