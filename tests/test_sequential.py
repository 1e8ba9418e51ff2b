"""The set-based update, backfill, trigger and replay jobs equal applying the
changes one at a time."""

from __future__ import annotations

import os

import pytest

import sequential
from conftest import data_dir
from fleetdesk.operators import changes as C, sync, tax
from fleetdesk.plans import params
from fleetdesk.sources.schemas import PATCHABLE_FIELDS
from fleetdesk.sources.tables import Tables

FOLDERS = ["sf0.01", "odd"]


def folder_of(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name) if name == "odd" else data_dir(name)


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, spark):
    folder = folder_of(request.param)
    t = Tables(spark, folder)
    product = tax.fetch_charge_product(t.products)
    result = sync.apply_updates(
        t.requests, t.request_changes, t.rental_charges, t.rental_lines, product, t.currencies,
        params.NEXT_NUMBER, params.TZ,
    )
    return t, result, sequential.simulate(folder, params.NEXT_NUMBER, params.TZ)


def test_final_requests(case):
    _, result, sim = case
    got = {r.request_id: tuple(r[f] for f in PATCHABLE_FIELDS) for r in result.requests.collect()}
    want = {rid: tuple(st[f] for f in PATCHABLE_FIELDS) for rid, st in sim["requests"].items()}
    assert got == want


def test_backfill_numbers(case):
    _, result, sim = case
    got = sorted((r.change_id, r.request_id, r.report_number) for r in result.backfill.collect())
    assert got == sorted(sim["backfill"])


def test_triggers(case):
    t, _, sim = case
    _, _, marked = C.update_batch(t.requests, t.request_changes, params.NEXT_NUMBER, params.TZ)
    got = sorted((r.change_id, r.request_id, r.backfilled) for r in C.sync_triggers(marked).collect())
    assert got == sorted(sim["triggers"])


def test_patch_states(case):
    t, _, sim = case
    got = sorted(
        (r.change_id, r.request_id, tuple(r[f] for f in PATCHABLE_FIELDS))
        for r in C.request_patch(t.requests, t.request_changes).collect()
    )
    # The patch states carry no backfill, so compare with a run that never numbers.
    plain = sequential.simulate_without_backfill(t.root)
    assert got == sorted(plain)


def test_replayed_charges(case):
    _, result, sim = case
    cols = ["charge_id", "rental_line_id", "request_id", "charge_date", "product_id", "quantity", "amount", "description"]
    got = sorted(tuple(r[c] for c in cols) for r in result.charges.collect())
    want = sorted(tuple(c[k] for k in cols) for c in sim["charges"].values())
    assert got == want


def test_line_currencies(case):
    t, result, sim = case
    lines = {r.rental_line_id: r.service_currency_id for r in t.rental_lines.collect()}
    lines.update({k: v for k, v in sim["line_currency"].items() if k in lines})
    got = {r.rental_line_id: r.service_currency_id for r in result.rental_lines.collect()}
    assert got == lines


def test_update_audit_equals_field_change_log(case):
    t, result, _ = case
    expected = C.field_change_log(t.requests, t.request_changes)
    assert sorted(map(tuple, result.audit.collect())) == sorted(map(tuple, expected.collect()))
