"""One file per key, written from sorted parts, however large a file gets.

Parts are dealt out by range, so that several tasks write a file with very many parts, each its
own stretch of it under a draft name. A second step gives a file of one stretch its final name,
and copies several stretches one after another into a new draft first. Tasks hold one batch of
parts at a time, and a final name only ever belongs to a whole file: a task that fails or runs
again leaves drafts behind, which go once all files are there.
"""

from __future__ import annotations

import hashlib
import sys
import uuid
from collections.abc import Callable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Python workers need not have this package installed: ship this module's functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Files in one folder stay few: they are dealt to so many.
FOLDERS = 1000
COPY_BYTES = 1 << 22
#: Files that a task writes before it passes their names on.
LISTED_FILES = 1000
FILE_SCHEMA = "key long, path string, n_parts long, n_bytes long, sha256 string"


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Scalar, int, memoryview]]:
    """(key, place of the first part, number of parts, their texts) of each run of parts with the same
    key in a batch. The texts lie one after another in memory, so nothing is copied."""
    for batch in batches:
        keys, texts = batch.column(0).to_numpy(), batch.column(2).fill_null("").cast(pa.large_string())
        _, ends, data = texts.buffers()
        ends = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else []
        edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)] if len(keys) else []
        for first, last in pairwise(edges):
            yield int(keys[first]), batch.column(1)[first], last - first, memoryview(data or b"")[ends[first] : ends[last]]


def _write_stretches(batches: Iterator[pa.RecordBatch], drafts: str) -> Iterator[pa.RecordBatch]:
    """Write each run of parts with the same key to a draft of its own."""
    store, root = fs.FileSystem.from_uri(drafts)
    store.create_dir(root, recursive=True)
    written: list[tuple] = []

    def rows() -> pa.RecordBatch:
        keys, firsts, *others = zip(*written, strict=True)
        columns = [pa.array(keys), pa.array([f.as_py() for f in firsts], firsts[0].type), *map(pa.array, others)]
        written.clear()
        return pa.RecordBatch.from_arrays(columns, ["key", "first", "path", "n_parts", "n_bytes", "sha256"])

    for key, run in groupby(_blocks(batches), key=lambda block: block[0]):
        path, digest, first, n_parts, n_bytes = f"{root}/{uuid.uuid4().hex}", hashlib.sha256(), None, 0, 0
        with store.open_output_stream(path) as file:
            for _, place, parts, texts in run:
                file.write(texts)
                digest.update(texts)
                first = place if first is None else first
                n_parts, n_bytes = n_parts + parts, n_bytes + len(texts)
        written.append((key, first, path, n_parts, n_bytes, digest.hexdigest()))
        if len(written) == LISTED_FILES:
            yield rows()
    if written:
        yield rows()


def _exists(store: fs.FileSystem, path: str) -> bool:
    return store.get_file_info(path).type != fs.FileType.NotFound


def _finish_files(batches: Iterator[pa.RecordBatch], folder: str, drafts: str, suffix: str) -> Iterator[pa.RecordBatch]:
    """Give each file its final name, joining its stretches if there are several."""
    store, root = fs.FileSystem.from_uri(folder)
    _, draft_root = fs.FileSystem.from_uri(drafts)
    made = set()
    for batch in batches:
        files = []
        for row in batch.to_pylist():
            key, stretches = row["key"], row["stretches"]
            place = f"{root}/{key % FOLDERS:03d}"
            final = f"{place}/{key}{suffix}"
            if place not in made:
                store.create_dir(place, recursive=True)
                made.add(place)
            draft, sha256 = stretches[0]["path"], stretches[0]["sha256"]
            if len(stretches) > 1:
                draft, digest = f"{draft_root}/{uuid.uuid4().hex}", hashlib.sha256()
                with store.open_output_stream(draft) as out:
                    for stretch in stretches:
                        with store.open_input_stream(stretch["path"]) as file:
                            while data := file.read(COPY_BYTES):
                                out.write(data)
                                digest.update(data)
                sha256 = digest.hexdigest()
            # A draft that is gone was named by an earlier attempt of this task.
            if _exists(store, draft) or not _exists(store, final):
                store.move(draft, final)
            n_parts, n_bytes = (sum(s[c] for s in stretches) for c in ("n_parts", "n_bytes"))
            files.append({"key": key, "path": final, "n_parts": n_parts, "n_bytes": n_bytes, "sha256": sha256})
        yield pa.RecordBatch.from_pylist(files, schema=pa.schema(
            [("key", pa.int64()), ("path", pa.string()), ("n_parts", pa.int64()), ("n_bytes", pa.int64()), ("sha256", pa.string())]
        ))


def write_files(
    parts: DataFrame, key: str, order: list[str], text: str, folder: str, stage: Callable[[DataFrame, str], DataFrame],
    suffix: str = "",
) -> DataFrame:
    """Write the ``text`` of each ``key``'s parts, by ``order``, to one UTF-8 file under ``folder``.

    Returns (key, path, n_parts, n_bytes, sha256). ``folder`` must be new and in a store that
    pyarrow knows; ``order`` must be unique within a key; null text adds nothing. ``stage``
    writes a table and gives it back, so that no file is written twice."""
    tasks = int(parts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    drafts = f"{folder}/_drafts"
    place = F.struct(*order).alias("place")
    dealt = parts.repartitionByRange(tasks, key, *order).sortWithinPartitions(key, *order).select(key, place, text)
    kind = dealt.schema["place"].dataType.simpleString()
    stretches = stage(
        dealt.mapInArrow(
            lambda batches: _write_stretches(batches, drafts),
            f"key long, first {kind}, path string, n_parts long, n_bytes long, sha256 string",
        ),
        "file_stretches",
    )
    # A key has at most one stretch per task.
    of_file = stretches.groupBy("key").agg(
        F.array_sort(F.collect_list(F.struct("first", "path", "n_parts", "n_bytes", "sha256"))).alias("stretches")
    )
    files = stage(of_file.mapInArrow(lambda batches: _finish_files(batches, folder, drafts, suffix), FILE_SCHEMA), "file_list")
    store, made = fs.FileSystem.from_uri(drafts)
    if _exists(store, made):
        store.delete_dir(made)
    return files
