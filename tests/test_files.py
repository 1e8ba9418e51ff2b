"""Files written from parts: whole, in order, and the same however the work is cut."""

from __future__ import annotations

import hashlib
import os
import tempfile
from collections import defaultdict

import pyarrow as pa

from conftest import data_dir
from fleetdesk.plans import jobs, params
from fleetdesk.sources.files import _blocks, write_files
from fleetdesk.sources.tables import Tables, stager


def _files(folder: str) -> dict[str, bytes]:
    found = {}
    for path, _, names in os.walk(folder):
        found |= {name: open(os.path.join(path, name), "rb").read() for name in names if not name.endswith(".crc")}
    return found


def test_a_key_with_most_parts_is_written_by_several_tasks(spark):
    """Parts out of order, null and empty texts, and one key with nine tenths of the parts."""
    out = tempfile.mkdtemp(prefix="/tmp/run-")
    rows = [(1 if i % 10 else i + 2, i % 3, i, None if i % 7 == 0 else "ñ" * (i % 5)) for i in range(3000, 0, -1)]
    parts = spark.createDataFrame(rows, "id long, section int, part int, text string").repartition(5)
    got = write_files(parts, "id", ["section", "part"], "text", f"{out}/files", stager(out), ".txt").collect()
    want = defaultdict(list)
    for key, *_, text in sorted(rows, key=lambda r: r[:3]):
        want[key].append(text or "")
    assert _files(f"{out}/files") == {f"{key}.txt": "".join(texts).encode() for key, texts in want.items()}
    assert {(r.key, r.n_parts) for r in got} == {(key, len(texts)) for key, texts in want.items()}
    for r in got:
        content = open(r.path, "rb").read()
        assert (r.n_bytes, r.sha256) == (len(content), hashlib.sha256(content).hexdigest())
    assert spark.read.parquet(f"{out}/file_stretches").filter("key = 1").count() > 1


def test_parts_of_a_key_are_taken_together():
    """A batch cut out of a larger one, with null and empty texts."""
    rows = [(1, 1, "skipped"), (1, 2, "é"), (1, 3, None), (1, 4, "b"), (2, 1, ""), (3, 1, "c"), (3, 2, "d")]
    batch = pa.record_batch([pa.array(c) for c in zip(*rows, strict=True)], ["key", "place", "text"])
    found = [(key, place.as_py(), parts, bytes(texts)) for key, place, parts, texts in _blocks(iter([batch[1:], batch[:0], batch[5:]]))]
    assert found == [(1, 2, 3, "éb".encode()), (2, 1, 1, b""), (3, 1, 2, b"cd"), (3, 1, 2, b"cd")]


def test_no_parts_give_no_files(spark):
    out = tempfile.mkdtemp(prefix="/tmp/run-")
    parts = spark.createDataFrame([], "id long, part int, text string")
    assert write_files(parts, "id", ["part"], "text", f"{out}/files", stager(out)).count() == 0
    assert _files(f"{out}/files") == {}


def test_a_report_is_the_same_alone_and_among_others(spark):
    t = Tables(spark, data_dir("sf0.001"))
    out = tempfile.mkdtemp(prefix="/tmp/run-")
    everything = {r.request_id: r.asDict() for r in jobs.report_files_job(t, t.requests, f"{out}/all", params.AS_OF).collect()}
    assert len(everything) == t.requests.count()
    largest = max(everything.values(), key=lambda r: r["n_parts"])["request_id"]
    alone = jobs.report_files_job(t, t.requests.filter(f"request_id = {largest}"), f"{out}/one", params.AS_OF).first()
    assert alone.asDict() | {"path": ""} == everything[largest] | {"path": ""}
    parts = spark.read.parquet(f"{out}/all/report_parts").filter(f"request_id = {largest}").orderBy("section", "part")
    assert open(alone.path, "rb").read() == "".join(r.html for r in parts.collect()).encode()
