"""Removal of long byte strings that an earlier document already holds.

Texts are cut into overlapping pieces so that every string of ``LENGTH`` bytes lies
whole in the piece of its anchor, the ``GRAM``-byte substring with the smallest hash in
it. Equal strings have equal anchors, so each anchor's pieces can be judged on their own:
a suffix array over them, ``LENGTH`` bytes deep, brings equal strings together.

Pieces whose anchor occurs in one document only are dropped before anything is shuffled,
by a filter of fixed size that may let some through but never loses one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetdesk.llm.common import stored
from fleetdesk.llm.textarrays import prefix_hashes, range_hashes, text_slices

LENGTH = 50
GRAM = 24

#: Bits of the filter of anchors that occur in several documents.
FILTER_BITS = 1 << 26

#: Bytes of pieces sorted in one suffix array.
SORTED_BYTES = 1 << 20


def _anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row, hash, first, end) of every piece: the strings that start in data[first:end]
    share one anchor. Only texts of ``LENGTH`` bytes or more have pieces."""
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 4
    places = np.arange(len(data) - GRAM + 1)
    grams = range_hashes(prefix_hashes(data), places, places + GRAM)
    # Each value keeps its place in the low bits, so the smallest also tells where it is.
    low = np.uint64((1 << max(1, int(len(data)).bit_length())) - 1)
    keyed = (grams & ~low) | places.astype(np.uint64)
    width, smallest = 1, keyed
    wanted = LENGTH - GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        width += step
    rows = np.searchsorted(offsets, np.arange(len(smallest)), side="right") - 1
    inside = np.arange(len(smallest)) + LENGTH <= offsets[rows + 1]
    starts = np.flatnonzero(inside)
    anchor, rows = (smallest[starts] & low).astype(np.int64), rows[starts]
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (rows[1:] != rows[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1 if len(first) else first
    return rows[first], grams[anchor[first]].view(np.int64), starts[first], starts[last] + 1


def _shared_anchors(docs: DataFrame) -> np.ndarray:
    """A bit per hash: set for every anchor that several documents have."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_slices(batch.column("text")):
                rows, hashes, _, _ = _anchors(data, offsets)
                order = np.lexsort((rows, hashes))
                rows, hashes = rows[order], hashes[order]
                fresh = np.ones(len(rows), dtype=bool)
                fresh[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
                distinct, counts = np.unique(hashes[fresh], return_counts=True)
                yield pa.RecordBatch.from_pydict({"anchor": distinct, "docs": counts.astype(np.int32)})

    bit = F.col("anchor").bitwiseAND(FILTER_BITS - 1)
    words = stored(
        docs.select("text")
        .mapInArrow(run, "anchor long, docs int")
        .groupBy("anchor")
        .agg(F.sum("docs").alias("docs"))
        .filter("docs > 1")
        .groupBy(F.shiftright(bit, 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, CAST(anchor & 63 AS INT))")).alias("bits")),
        "shared-anchors",
    ).toArrow()
    found = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    found[words["word"].to_numpy()] = words["bits"].to_numpy()
    return found


def suffix_order(data: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of ``data`` at ``starts``, ordered by their first ``depth`` bytes (8 at least, and all
    there), and a flag for each that begins with other bytes than the one before it."""
    blocks = np.lib.stride_tricks.sliding_window_view(data, 8)
    at = [*range(0, depth - 7, 8), *([depth - 8] if depth % 8 else [])]
    keys = [blocks[starts + k].view(">u8")[:, 0].astype(np.uint64) for k in at]
    order = np.lexsort(keys[::-1])
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([key[order[1:]] != key[order[:-1]] for key in keys])
    return starts[order], new


def _changes(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Flags of the rows whose anchor, and whose anchor or piece, differs from the row before."""
    anchor, piece = rows.column("anchor").to_numpy(), rows.column("piece")
    other_anchor, other = np.ones((2, len(rows)), bool)
    other_anchor[1:] = anchor[1:] != anchor[:-1]
    other[1:] = other_anchor[1:] | pc.not_equal(piece[1:], piece[:-1]).to_numpy(zero_copy_only=False)
    return other_anchor, other


def _spans(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"doc_id": doc, "start": start, "end": end})


def _shared_strings(rows: pa.RecordBatch) -> pa.RecordBatch:
    """The runs of strings in these pieces that also start in a piece of a smaller document.
    Rows with equal pieces follow one another and belong to one document."""
    first = np.flatnonzero(_changes(rows)[1])
    users = np.diff(np.append(first, len(rows)))
    pieces = rows.column("piece").take(pa.array(first))
    data = np.frombuffer(b"".join(pieces.to_pylist()), np.uint8)
    size = pc.binary_length(pieces).to_numpy().astype(np.int64)
    begin = np.cumsum(size) - size
    strings = size - LENGTH + 1
    starts = np.arange(strings.sum()) + np.repeat(begin - (np.cumsum(strings) - strings), strings)
    order, new = suffix_order(data, starts, LENGTH)
    owner = rows.column("doc_id").to_numpy()[first][np.searchsorted(begin, order, side="right") - 1]
    least = np.minimum.reduceat(owner, np.flatnonzero(new))[np.cumsum(new) - 1]
    late = np.sort(order[owner > least])
    # Strings of two pieces never follow one another: a piece ends LENGTH - 1 bytes after its last start.
    cut = np.diff(late) != 1
    run, last = late[np.append(True, cut)[: len(late)]], late[np.append(cut, True)[: len(late)]]
    piece = np.searchsorted(begin, run, side="right") - 1
    # Each run counts for all rows that hold its piece.
    times = users[piece]
    row = np.repeat(first[piece] - (np.cumsum(times) - times), times) + np.arange(times.sum())
    at = rows.column("start").to_numpy()[row]
    return _spans(
        rows.column("doc_id").to_numpy()[row], at + np.repeat(run - begin[piece], times), at + np.repeat(last - begin[piece] + LENGTH, times)
    )


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces come by anchor, piece and document: of equal pieces only those of the first document
    are sorted, the others are covered whole. An anchor with one distinct piece has nothing to sort."""
    held: list[pa.RecordBatch] = []
    waiting: list[pa.RecordBatch] = []
    size = 0
    for batch in chain(batches, [None]):
        parts = held if batch is None else [*held, batch]
        if not sum(map(len, parts)):
            continue
        rows = pa.concat_batches(parts)
        other_anchor, other = _changes(rows)
        anchor, piece = np.cumsum(other_anchor) - 1, np.cumsum(other) - 1
        doc, start = rows.column("doc_id").to_numpy(), rows.column("start").to_numpy()
        late = doc > doc[other][piece]
        length = pc.binary_length(rows.column("piece")).to_numpy()
        yield _spans(doc[late], start[late], start[late] + length[late])
        # The next batch may go on with the last anchor.
        going = (anchor == anchor[-1]) & (batch is not None)
        held = [rows.filter(pa.array(~late & going))]
        chosen = ~late & ~going & (np.bincount(anchor[other]) > 1)[anchor]
        if chosen.any():
            waiting.append(rows.filter(pa.array(chosen)))
            size += int(length[chosen].sum())
        if size > SORTED_BYTES:
            yield _shared_strings(pa.concat_batches(waiting))
            waiting, size = [], 0
    if waiting:
        yield _shared_strings(pa.concat_batches(waiting))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, start, end): byte ranges covered by strings of ``LENGTH`` bytes that also
    start in a document with a smaller id. Ranges may overlap and touch."""
    known = docs.sparkSession.sparkContext.broadcast(_shared_anchors(docs))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for row, data, offsets in text_slices(batch.column("text")):
                rows, anchors, first, end = _anchors(data, offsets)
                bit = anchors & (FILTER_BITS - 1)
                keep = (known.value[bit >> 6] >> (bit & 63)) & 1 == 1
                rows, anchors, first, end = rows[keep], anchors[keep], first[keep], end[keep]
                text = data.tobytes()
                yield pa.RecordBatch.from_pydict(
                    {
                        "anchor": anchors,
                        "piece": pa.array([text[a : b + LENGTH - 1] for a, b in zip(first, end, strict=True)], pa.binary()),
                        "doc_id": ids[row + rows],
                        "start": first - offsets[rows],
                    }
                )

    return (
        docs.filter(F.col("doc_id").isNotNull())
        .select("doc_id", "text")
        .mapInArrow(cut, "anchor long, piece binary, doc_id long, start long")
        .repartition("anchor")
        .sortWithinPartitions("anchor", "piece", "doc_id")
        .mapInArrow(_judge, "doc_id long, start long, end long")
    )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What is left of each text without the strings that earlier documents hold: doc_id,
    n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256, kept (the bytes left).

    Strings are compared as UTF-8 bytes, within documents, on the input as it is. A null
    text is empty. Rows without doc_id are left out; rows that repeat a doc_id share its
    removed ranges and don't remove each other's text."""
    spans = stored(repeated_spans(docs), "repeated-spans")
    ranges = spans.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("ranges"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, value, found in zip(*(batch.column(k) for k in ("doc_id", "text", "ranges")), strict=True):
                text, parts, at, spans_seen = (value.as_py() or "").encode(), [], 0, 0
                end = -1
                for one in found.as_py() or []:
                    if one["start"] > end:
                        spans_seen += 1
                        parts.append(text[at : one["start"]])
                    at = end = max(end, one["end"])
                kept = b"".join([*parts, text[at:]])
                rows.append((doc.as_py(), len(text), len(text) - len(kept), spans_seen, hashlib.sha256(kept).hexdigest(), kept))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)] if rows else [pa.array([], t) for t in types],
                names,
            )

    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    whole = docs.filter(F.col("doc_id").isNotNull()).select("doc_id", "text").join(ranges, "doc_id", "left")
    return whole.select("doc_id", "text", "ranges").mapInArrow(apply, schema)
