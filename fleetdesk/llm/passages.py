"""Removal of passages of many words that stand more than once in a corpus.

Every window of ``length`` words has an anchor, the run of ``SEED`` words with the smallest
hash in it, so equal passages share anchors. Documents are joined on them, and each shared
anchor is extended both ways. Where all its surroundings agree, it grows at once to the whole
piece of text that has this anchor; elsewhere each way to extend it to ``length`` words, so
many to the left and the rest to the right, is looked up among the other places. Extensions
that meet form the maximal repeats. All places of an anchor are extended together, not pair
by pair, so a passage that stands n times costs n steps, and no anchor has to fit in a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetdesk.llm.common import stored
from fleetdesk.llm.textarrays import (
    WHITE_SPACE,
    mix,
    prefix_hashes,
    range_hashes,
    separator_table,
    sequence_sums,
    text_slices,
    words,
)

SEED = 12

#: Most bits of each filter of anchors; 16 a shared anchor below that.
FILTER_BITS = 1 << 28

_WHITE = separator_table(WHITE_SPACE)
_LOW = np.uint64(0xFFFFFFFF)


def _pieces(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(row, first word in it, windows, anchor, first word of all, hash sums of words): pieces
    are runs of windows with one anchor."""
    starts, ends, rows = words(data, offsets, _WHITE)
    sums = sequence_sums(range_hashes(prefix_hashes(data), starts, ends))
    if len(starts) < length:
        return (*(np.zeros(0, np.int64),) * 5, sums)
    places = np.arange(len(starts) - SEED + 1)
    grams = range_hashes(sums, places, places + SEED)
    # The upper half of a hash is compared; the lower half holds the place, so the first of
    # equal ones wins in every text.
    smallest, width, wanted = (grams & ~_LOW) | places.astype(np.uint64), 1, length - SEED + 1
    while width < wanted:
        step = min(width, wanted - width)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        width += step
    inside = np.flatnonzero(rows[: len(smallest)] == rows[length - 1 :])
    if not len(inside):
        return (*(np.zeros(0, np.int64),) * 5, sums)
    at, row = (smallest[inside] & _LOW).astype(np.int64), rows[inside]
    first = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (row[1:] != row[:-1])]))
    count = np.diff(np.append(first, len(inside)))
    begin = np.searchsorted(rows, row[first])
    return row[first], inside[first] - begin, count, grams[at[first]].view(np.int64), inside[first], sums


def _whole(sums: np.ndarray, begin: np.ndarray, count: np.ndarray, length: int) -> np.ndarray:
    """A hash of each piece's words, all windows included."""
    return mix(range_hashes(sums, begin, begin + count + length - 1), seed=3).view(np.int64)


def _shared_anchors(docs: DataFrame, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Two filters of a bit per hash: anchors that stand at several places, and those of
    them whose pieces differ."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_slices(batch.column("text")):
                _, _, count, anchors, begin, sums = _pieces(data, offsets, length)
                whole = _whole(sums, begin, count, length)
                order = np.lexsort((whole, anchors))
                anchors, whole = anchors[order], whole[order]
                first = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]])) if len(anchors) else order
                last = np.append(first[1:], len(anchors)) - 1 if len(first) else first
                columns = [anchors[first], last - first + 1, whole[first], whole[last]]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor", "n", "least", "most"])

    shared = stored(
        docs.select("text")
        .mapInArrow(run, "anchor long, n long, least long, most long")
        .groupBy("anchor")
        .agg(F.sum("n").alias("n"), F.min("least").alias("least"), F.max("most").alias("most"))
        .filter("n > 1")
        .select("anchor", F.expr("least != most").alias("differ")),
        "shared-anchors",
    )
    size = min(FILTER_BITS, 1 << max(16, (16 * shared.count()).bit_length()))
    bit = F.expr("shiftleft(1L, CAST(anchor & 63 AS INT))")
    found = (
        shared.groupBy(F.shiftright(F.col("anchor").bitwiseAND(size - 1), 6).alias("at"))
        .agg(F.bit_or(bit).alias("shared"), F.bit_or(F.when(F.col("differ"), bit).otherwise(F.lit(0).cast("long"))).alias("differ"))
        .toArrow()
    )
    filters = np.zeros((2, size // 64), dtype=np.int64)
    for k, name in enumerate(("shared", "differ")):
        filters[k, found["at"].to_numpy()] = found[name].to_numpy()
    return filters[0], filters[1]


def _has(bits: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    at = anchors & (64 * len(bits) - 1)
    return (bits[at >> 6] >> (at & 63)) & 1 == 1


def repeated_passages(docs: DataFrame, length: int) -> DataFrame:
    """(doc_id, digest, first, words): runs of ``words`` words, from word ``first`` on, that also
    stand elsewhere. Runs may overlap. ``docs`` has doc_id, digest and text."""
    known = docs.sparkSession.sparkContext.broadcast(_shared_anchors(docs, length))

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared, differ = known.value
        for batch in batches:
            ids, digests = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "digest"))
            for row, data, offsets in text_slices(batch.column("text")):
                rows, first, count, anchors, begin, sums = _pieces(data, offsets, length)
                keep = np.flatnonzero(_has(shared, anchors))
                rows, first, count, anchors, begin = (x[keep] for x in (rows, first, count, anchors, begin))
                each = np.where(_has(differ, anchors), count, 1)
                piece = np.repeat(np.arange(len(each)), each)
                shift = np.arange(len(piece)) - np.repeat(np.cumsum(each) - each, each)
                size = np.where(each == count, 1, count)[piece]
                columns = {
                    "anchor": anchors[piece],
                    "extended": _whole(sums, begin[piece] + shift, size, length),
                    "doc_id": ids[row + rows[piece]],
                    "digest": digests[row + rows[piece]],
                    "first": (first[piece] + shift).astype(np.int32),
                    "words": (size + length - 1).astype(np.int32),
                }
                yield pa.RecordBatch.from_pydict(columns)

    places = stored(
        docs.select("doc_id", "digest", "text").mapInArrow(
            extend, "anchor long, extended long, doc_id long, digest long, first int, words int"
        ),
        "anchored-passages",
    )
    several = places.groupBy("anchor", "extended").count().filter("count > 1")
    return places.join(several, ["anchor", "extended"], "left_semi").select("doc_id", "digest", "first", "words")


def remove_passages(docs: DataFrame, length: int = 35) -> DataFrame:
    """What is left of each text without the passages of ``length`` words or more that stand
    anywhere else, in the same text too: doc_id, n_words, n_removed, n_passages (maximal
    removed runs), kept_sha256, kept (the words left, joined by single blanks).

    Every copy of a passage goes, the first one too; passages are compared on the input, word
    by word as written. Words are runs of anything but ASCII white space. A null or empty text has
    none. A repeated row counts as another copy. Rows without doc_id are left out, an empty
    table gives no rows, and other columns are ignored."""
    docs = docs.filter(F.col("doc_id").isNotNull()).select("doc_id", F.xxhash64("text").alias("digest"), "text")
    runs = (
        repeated_passages(docs, length)
        .groupBy("doc_id", "digest")
        .agg(F.sort_array(F.collect_set(F.struct("first", "words"))).alias("runs"))
    )
    names = ["doc_id", "n_words", "n_removed", "n_passages", "kept_sha256", "kept"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, value, found in zip(*(batch.column(k) for k in ("doc_id", "text", "runs")), strict=True):
                text, parts, at, passages, end = (value.as_py() or "").encode().split(), [], 0, 0, -1
                for run in found.as_py() or []:
                    if run["first"] > end:
                        passages += 1
                        parts += text[at : run["first"]]
                    at = end = max(end, run["first"] + run["words"])
                parts += text[at:]
                kept = b" ".join(parts)
                rows.append((doc.as_py(), len(text), len(text) - len(parts), passages, hashlib.sha256(kept).hexdigest(), kept.decode()))
            columns = zip(*rows, strict=True) if rows else [[]] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    schema = "doc_id long, n_words long, n_removed long, n_passages long, kept_sha256 string, kept string"
    return docs.join(runs, ["doc_id", "digest"], "left").select("doc_id", "text", "runs").mapInArrow(apply, schema)
