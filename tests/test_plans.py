"""Physical plans stay on the JVM: batch queries use no Python UDF, scans read
only the columns they need, and report documents come one per request."""

from __future__ import annotations

import pytest

from conftest import data_dir
from fleetdesk.plans import analytics, billing, changes, reports
from fleetdesk.sources.tables import Tables
from fleetdesk.operators import report as R
from fleetdesk.plans import params

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

QUERIES = [
    billing.charge_rows,
    billing.net_amount_declared,
    changes.request_patch,
    changes.number_backfill,
    changes.field_change_log,
    changes.late_change_report,
    reports.evidence_grid,
    reports.evidence_image_profile,
    reports.asset_profile,
    analytics.repeat_repairs_30d,
    analytics.duplicate_photos,
    analytics.request_copies,
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_in_plan(spark, query):
    plan = plan_of(query(spark, data_dir("sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_scan_reads_only_needed_columns(spark):
    plan = plan_of(billing.charge_rows(spark, data_dir("sf0.01")))
    scan = [line for line in plan.splitlines() if "requests.parquet" in line][0]
    for unused in ("evaluation_html", "closing_text", "name,", "eval_engine"):
        assert unused not in scan


def test_one_document_per_request(spark):
    t = Tables(spark, data_dir("sf0.01"))
    docs = R.report_documents(
        t.requests, t.evidence, t.employees, t.partners, t.vehicles, t.equipment, t.currencies, params.AS_OF
    )
    rows = docs.select("request_id", "n_evidence", "html").collect()
    assert len(rows) == len({r.request_id for r in rows}) == t.requests.count()
    counts = {r.request_id: r.n_evidence for r in reports.evidence_collect(spark, data_dir("sf0.01")).collect()}
    for r in rows:
        assert r.n_evidence == counts[r.request_id]
        assert r.html.count("<section>") == 9 and r.html.count("<img ") <= r.n_evidence
