"""Streams, once drained, equal their batch forms: for any split of the input
into micro-batches that keeps call order, with redelivered rows, and across a
stop and restart."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from fleetdesk.operators import changes as C, evidence as E, sync, tax
from fleetdesk.plans import params, streams
from fleetdesk.sources.keyed import Commit, KeyedTables
from fleetdesk.sources.sequence import NumberSequence
from fleetdesk.sources.tables import Tables, stream_table
from fleetdesk.streaming import audit, charges, hourly, ingest, releases
from oracle import assert_same

SOURCE = data_dir("sf0.01")


def _write_parts(folder: str, table: pa.Table, parts: int) -> list[str]:
    """Write ``table`` as ``parts`` files with increasing modification times."""
    os.makedirs(folder)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
        paths.append(path)
    return paths


def _staged_root(name: str, parts: int, redeliver: bool = True) -> tuple[str, list[str]]:
    """A table folder like SOURCE whose ``name`` table is split into parts held
    back in a side folder; returns the root and the part files to release."""
    root = tempfile.mkdtemp(prefix="/tmp/run-")
    for entry in os.listdir(SOURCE):
        if entry != f"{name}.parquet":
            os.symlink(os.path.join(SOURCE, entry), os.path.join(root, entry))
    keys = {"request_changes": "change_id", "desk_calls": "call_id", "evidence": "evidence_id", "requests": "request_id"}
    key = keys[name]
    table = pq.read_table(os.path.join(SOURCE, f"{name}.parquet")).sort_by(key)
    if redeliver:
        # The same row delivered again in a later micro-batch.
        table = pa.concat_tables([table, table.slice(table.num_rows // 3, 5)])
    held = os.path.join(root, "_held")
    paths = _write_parts(held, table, parts)
    os.makedirs(os.path.join(root, f"{name}.parquet"))
    return root, paths


def _release(root: str, name: str, paths: list[str]) -> None:
    for path in paths:
        os.rename(path, os.path.join(root, f"{name}.parquet", os.path.basename(path)))


def _rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def batch_tables(spark):
    return Tables(spark, SOURCE)


def test_charge_sync_stream_equals_replay_after_restart(spark, batch_tables):
    t = batch_tables
    product = tax.fetch_charge_product(t.products)
    expected = sync.apply_updates(
        t.requests, t.request_changes, t.rental_charges, t.rental_lines, product, t.currencies,
        params.NEXT_NUMBER, params.TZ,
    )
    root, parts = _staged_root("request_changes", 4)
    work = tempfile.mkdtemp(prefix="/tmp/run-")
    initial = {"requests": t.requests, "rental_charges": t.rental_charges, "rental_lines": t.rental_lines}
    for release in (parts[:2], parts[2:]):
        _release(root, "request_changes", release)
        source = stream_table(spark, root, "request_changes", max_files_per_trigger=1)
        numbers = NumberSequence(spark, f"{work}/numbers", params.NEXT_NUMBER)
        charges.charge_sync_stream(
            source, initial, product, t.currencies, work, numbers, params.TZ, buckets=8
        ).awaitTermination()
    assert _rows(charges.current_table(spark, work, "rental_charges")) == _rows(expected.charges)
    assert _rows(charges.current_table(spark, work, "rental_lines")) == _rows(expected.rental_lines)
    requests = charges.current_table(spark, work, "requests")
    assert _rows(requests) == _rows(expected.requests.select(*requests.columns))


def test_a_small_batch_touches_only_its_buckets(spark, batch_tables):
    t = batch_tables
    product, work = tax.fetch_charge_product(t.products), tempfile.mkdtemp(prefix="/tmp/run-")
    initial = {"requests": t.requests, "rental_charges": t.rental_charges, "rental_lines": t.rental_lines}
    root, parts = _staged_root("request_changes", 200, redeliver=False)
    store = charges.KeyedTables(spark, f"{work}/state", charges.STATE, 64)
    versions = []
    for release in ([], parts[:1]):
        _release(root, "request_changes", release)
        source = stream_table(spark, root, "request_changes")
        numbers = NumberSequence(spark, f"{work}/numbers", params.NEXT_NUMBER)
        charges.charge_sync_stream(
            source, initial, product, t.currencies, work, numbers, params.TZ, buckets=64
        ).awaitTermination()
        versions.append(store.latest())
    for name, most in (("requests", 16), ("rental_charges", 16), ("rental_lines", 32)):
        before, after = (v.versions[name] for v in versions)
        rewritten = {b for b in after if after[b] != before.get(b)}
        assert 0 < len(rewritten) <= most < len(before)
        files = store.read(versions[1], name, sorted(rewritten)).inputFiles()
        assert {int(f.split("bucket=")[1].split("/")[0]) for f in files} == rewritten


def test_request_intake_goes_on_after_restart(spark, batch_tables):
    """Calls in several batches, some delivered again, and a second run of the stream."""
    t = batch_tables
    product, work = tax.fetch_charge_product(t.products), tempfile.mkdtemp(prefix="/tmp/run-")
    root, parts = _staged_root("desk_calls", 4)
    for release in (parts[:3], parts[3:]):
        _release(root, "desk_calls", release)
        source = stream_table(spark, root, "desk_calls", max_files_per_trigger=1)
        numbers = NumberSequence(spark, f"{work}/numbers", params.NEXT_NUMBER)
        charges.request_intake_stream(
            source, t.rental_lines, product, t.currencies, work, numbers, params.TZ, buckets=4
        ).awaitTermination()
    assert_same(charges.billed_requests(spark, work), SOURCE, streams.REQUEST_INTAKE_STREAM_SQL)
    lines = charges.current_table(spark, work, "rental_lines")
    assert lines.count() == t.rental_lines.count()
    assert lines.join(t.rental_lines, lines.columns, "left_anti").count() > 0
    root, parts = _staged_root("desk_calls", 1)
    _release(root, "desk_calls", parts)
    with pytest.raises(Exception, match="no saleable service product"):
        charges.request_intake_stream(
            stream_table(spark, root, "desk_calls"), t.rental_lines, None, t.currencies,
            tempfile.mkdtemp(prefix="/tmp/run-"), numbers, params.TZ,
        ).awaitTermination()


def test_audit_stream_equals_batch_log_after_restart(spark, batch_tables):
    t = batch_tables
    root, parts = _staged_root("request_changes", 3)
    work = tempfile.mkdtemp(prefix="/tmp/run-")
    for release in (parts[:1], parts[1:]):
        _release(root, "request_changes", release)
        source = stream_table(spark, root, "request_changes", max_files_per_trigger=1)
        audit.audit_log_stream(source, t.requests, work).awaitTermination()
    assert _rows(audit.audit_log(spark, work)) == _rows(C.field_change_log(t.requests, t.request_changes))


def test_audit_stream_applies_a_change_that_arrives_after_later_ones(spark, batch_tables):
    t = batch_tables
    root, parts = _staged_root("request_changes", 2, redeliver=False)
    work = tempfile.mkdtemp(prefix="/tmp/run-")
    for part in reversed(parts):
        _release(root, "request_changes", [part])
        source = stream_table(spark, root, "request_changes")
        audit.audit_log_stream(source, t.requests, work).awaitTermination()
    early = spark.read.parquet(parts[0].replace("_held", "request_changes.parquet")).select("change_id")
    assert audit.audit_log(spark, work).join(early, "change_id", "left_semi").count() > 0


def test_hourly_stream_equals_batch_counts_after_restart(spark, batch_tables):
    t = batch_tables
    root, parts = _staged_root("request_changes", 3)
    work = tempfile.mkdtemp(prefix="/tmp/run-")
    for release in (parts[:2], parts[2:]):
        _release(root, "request_changes", release)
        source = stream_table(spark, root, "request_changes", max_files_per_trigger=1)
        hourly.hourly_counts_stream(source, f"{work}/windows", f"{work}/checkpoint").awaitTermination()
    got = hourly.current_hourly_counts(spark, f"{work}/windows")
    assert _rows(got) == _rows(C.changes_per_hour(t.request_changes))


def test_evidence_stream_keeps_late_and_redelivered_rows_once(spark, batch_tables):
    t = batch_tables
    root, parts = _staged_root("evidence", 4)
    work = tempfile.mkdtemp(prefix="/tmp/run-")
    for release in (parts[:3], parts[3:]):
        _release(root, "evidence", release)
        source = stream_table(spark, root, "evidence", max_files_per_trigger=1)
        ingest.await_all(ingest.evidence_intake_streams(source, t.requests, f"{work}/tables", f"{work}/checkpoints"))
    cols = ["evidence_id", "request_id", "sequence", "name", "description", "image"]
    valid = spark.read.parquet(f"{work}/tables/evidence").select(*cols)
    orphans = spark.read.parquet(f"{work}/tables/evidence_quarantine").select(*cols)
    expected = E.evidence_intake(t.evidence, t.requests)
    assert _rows(valid) == _rows(expected.filter("is_valid").select(*cols))
    assert _rows(orphans) == _rows(expected.filter("not is_valid").select(*cols))


@pytest.mark.parametrize("first", ["evidence", "requests"])
def test_photos_wait_for_their_request_across_a_restart(spark, first):
    """Both streams in parts, some rows delivered again, one stream running ahead of the other."""
    work = tempfile.mkdtemp(prefix="/tmp/run-")
    staged = {name: _staged_root(name, 2) for name in ("evidence", "requests")}
    accepted = []
    for step in (0, 1):
        for name, (root, parts) in staged.items():
            _release(root, name, (parts if name == first else parts[:1]) if step == 0 else (parts[1:] if name != first else []))
        evidence, requests = (stream_table(spark, staged[n][0], n, max_files_per_trigger=1) for n in ("evidence", "requests"))
        releases.evidence_release_stream(evidence, requests, work, buckets=4).awaitTermination()
        accepted.append({r.evidence_id for r in releases.accepted_photos(spark, work).select("evidence_id").collect()})
    assert accepted[0] < accepted[1]
    photos = releases.accepted_photos(spark, work).unionByName(releases.waiting_photos(spark, work), allowMissingColumns=True)
    got = photos.select("evidence_id", "request_id", "sequence", "accepted_ts", "waited_seconds")
    assert_same(got, SOURCE, streams.EVIDENCE_RELEASE_STREAM_SQL)
    t = Tables(spark, SOURCE)
    images = releases.accepted_photos(spark, work).select("evidence_id", "image")
    assert _rows(images) == _rows(E.evidence_intake(t.evidence, t.requests).filter("is_valid").select("evidence_id", "image"))


def test_rows_of_an_unfinished_batch_do_not_count(spark, tmp_path):
    """A batch that wrote its rows and failed before its commit is repeated."""
    store = KeyedTables(spark, str(tmp_path), audit.STATE)
    rows = spark.createDataFrame([(1, 1, "city_id", None, "5")], audit.LOG_SCHEMA)
    assert store.read_appended("audit_log").isEmpty()
    store.publish(Commit(-1, {}))
    store.append(Commit(0, {}), "audit_log", rows)
    assert store.read_appended("audit_log").isEmpty()
    again = Commit(0, {})
    store.append(again, "audit_log", rows)
    store.publish(again)
    assert _rows(store.read_appended("audit_log")) == _rows(rows)
