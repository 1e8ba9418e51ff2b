"""Quality selection by importance resampling.

Two generative models over hashed n-grams are counted: one of target text
(documents labelled good), one of the raw corpus. A document's log weight is the mean
log ratio of their probabilities for its n-grams: a sum would let length decide. Adding
Gumbel noise to the log weights and keeping the k largest draws k documents without
replacement in proportion to their weights.

Toxic text reads like any other but for a few words, so it has a model of its own:
words, and word beginnings for inflected and compound ones, that stand in clearly
more toxic documents than in others. Texts with many of them are never drawn, and
neither is junk: texts whose n-grams weigh as little on average as those of documents
labelled bad, however long or short they are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetdesk.llm.common import map_texts, stored
from fleetdesk.llm.textarrays import (
    WHITE_SPACE,
    lower_ascii,
    mix,
    prefix_hashes,
    range_hashes,
    separator_table,
    text_slices,
    words,
)
from fleetdesk.operators.ranking import consecutive_numbers

BUCKETS = 1 << 16

WORD_BUCKETS = 1 << 20

#: Bytes of a word's beginning that count as a feature of their own.
BEGINNINGS = (4, 6)

#: Bytes of text whose n-grams are in memory at once.
SLICE = 1 << 18

#: Most labelled documents that the models are fitted on.
SAMPLE = 30_000

_WHITE = separator_table(WHITE_SPACE)
_NO_LETTER = separator_table(bytes(b for b in range(128) if not chr(b).isalpha()))


def _features(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, rows, buckets, their rows) per slice: four-byte n-grams, and pairs
    of neighbouring words reduced to whether the second repeats the first."""
    for first, data, offsets in text_slices(column, SLICE):
        wide = data.astype(np.uint64)
        codes = wide[:-3] << np.uint64(24) | wide[1:-2] << np.uint64(16) | wide[2:-1] << np.uint64(8) | wide[3:]
        rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        inside = rows[: len(codes)] == rows[3:] if len(codes) else np.zeros(0, bool)
        starts, ends, owners = words(data, offsets, _WHITE)
        hashes = range_hashes(prefix_hashes(data), starts, ends)
        pair = owners[1:] == owners[:-1]
        repeats = (hashes[1:] == hashes[:-1])[pair]
        grams = (mix(codes[inside]) & np.uint64(BUCKETS - 1)).astype(np.int64)
        buckets = np.concatenate([grams, BUCKETS + repeats])
        yield first, len(offsets) - 1, buckets, np.concatenate([rows[: len(codes)][inside], owners[1:][pair]])


def _word_features(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, words per row, buckets, their rows) per slice: lower-cased words, and
    the beginnings of longer ones."""
    for first, data, offsets in text_slices(column, SLICE):
        lowered = lower_ascii(data)
        starts, ends, owners = words(lowered, offsets, _NO_LETTER)
        sums = prefix_hashes(lowered)
        hashes, rows = [range_hashes(sums, starts, ends)], [owners]
        for length in BEGINNINGS:
            longer = ends - starts > length
            hashes.append(range_hashes(sums, starts[longer], starts[longer] + length))
            rows.append(owners[longer])
        buckets = (np.concatenate(hashes) & np.uint64(WORD_BUCKETS - 1)).astype(np.int64)
        yield first, np.bincount(owners, minlength=len(offsets) - 1), buckets, np.concatenate(rows)


def _toxic_words(marked: DataFrame) -> np.ndarray:
    """Per word bucket, the log ratio of its shares of toxic and of other documents, or 0
    where their difference may be chance. ``marked`` has text and toxic, true or false."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, WORD_BUCKETS), dtype=np.int64)
        docs = np.zeros(2, dtype=np.int64)
        for batch in batches:
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(np.int64)
            docs += np.bincount(toxic, minlength=2)
            for first, _, buckets, rows in _word_features(batch.column("text")):
                once = np.unique(rows * WORD_BUCKETS + buckets)
                np.add.at(total, (toxic[first + once // WORD_BUCKETS], once % WORD_BUCKETS), 1)
        used = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_pydict(
            {"bucket": np.append(used, -1)}
            | {name: np.append(total[k][used], docs[k]) for k, name in enumerate(("other", "toxic"))}
        )

    rows = (
        map_texts(marked, count, "bucket long, other long, toxic long")
        .groupBy("bucket")
        .agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))
        .filter("toxic > 0")
        .toArrow().to_pandas()
    )
    ratio = np.zeros(WORD_BUCKETS)
    docs = rows[rows.bucket == -1]
    if docs.empty or not docs.other.item():
        return ratio
    rows = rows[rows.bucket >= 0]
    found = np.stack([rows.other, rows.toxic]).astype(float)
    whole = np.array([[docs.other.item()], [docs.toxic.item()]], dtype=float)
    expected = found.sum(axis=0) * whole / whole.sum()
    surprise = 2 * (found * np.log(np.maximum(found, 1) / expected)).sum(axis=0)
    logs = np.log((found + 0.5) / (whole + 1))
    clear = (surprise > 2 * np.log(WORD_BUCKETS)) & (logs[1] > logs[0])
    ratio[rows.bucket[clear]] = (logs[1] - logs[0])[clear]
    return ratio


def dividing_value(low: np.ndarray, high: np.ndarray) -> float | None:
    """The value that best has ``low`` below and ``high`` above it, both counting by their
    shares; the middle of the widest gap of equally good ones. None if nothing divides them."""
    values = np.unique(np.concatenate([low, high]))
    if not len(low) or not len(high) or len(values) < 2:
        return None
    below = [np.searchsorted(np.sort(x), values[:-1], side="right") / len(x) for x in (low, high)]
    apart = below[0] - below[1]
    best = np.flatnonzero(np.isclose(apart, apart.max()))
    at = best[np.argmax(np.diff(values)[best])]
    return float(values[at : at + 2].mean()) if apart[at] > 0 else None


def _counts(docs: DataFrame) -> np.ndarray:
    """Per bucket, how often it occurs in raw and in target text; (text, target) rows.
    Each task sends one row per bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS + 2), dtype=np.int64)
        for batch in batches:
            target = batch.column("target").to_numpy(zero_copy_only=False)
            for first, n, buckets, rows in _features(batch.column("text")):
                total[0] += np.bincount(buckets, minlength=BUCKETS + 2)
                total[1] += np.bincount(buckets[target[first : first + n][rows]], minlength=BUCKETS + 2)
        used = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_pydict({"bucket": used, "raw": total[0][used], "target": total[1][used]})

    rows = (
        map_texts(docs, count, "bucket long, raw long, target long")
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toArrow().to_pandas()
    )
    out = np.zeros((2, BUCKETS + 2))
    out[:, rows.bucket.to_numpy()] = rows.raw, rows.target
    return out


def importance_weights(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """(doc_id, log_weight, toxicity, blank) for every document, given at most ``SAMPLE``
    labelled ones: doc_id, target, toxic.

    The target model is fitted on those marked as target; the raw model counts all
    documents. Without target documents every weight is 1 (log 0). The log weight is the mean
    over a text's byte n-grams plus that over its word pairs. Toxicity is the mean weight of a
    text's words in the toxic model, 0 without toxic labels. Blank texts are null or have no
    letter."""
    marked = docs.select("doc_id", "text").join(F.broadcast(labelled), "doc_id", "left")
    raw, target = _counts(marked.select("text", F.coalesce("target", F.lit(False)).alias("target")))
    ratio = np.zeros(BUCKETS + 2)
    for part in (slice(0, BUCKETS), slice(BUCKETS, BUCKETS + 2)):
        if target[part].sum():
            smooth = [(x[part] + 0.5) / (x[part] + 0.5).sum() for x in (target, raw)]
            ratio[part] = np.log(smooth[0] / smooth[1])
    toxic_words = _toxic_words(marked.filter("toxic IS NOT NULL").select("text", "toxic"))
    shared = docs.sparkSession.sparkContext.broadcast((ratio, toxic_words))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratio, toxic_words = shared.value
        for batch in batches:
            logs, toxicity, letters = np.zeros((3, batch.num_rows))
            for first, n, buckets, rows in _features(batch.column("text")):
                pairs = int(np.searchsorted(buckets >= BUCKETS, True))
                for part in (slice(0, pairs), slice(pairs, None)):
                    total = np.bincount(rows[part], weights=ratio[buckets[part]], minlength=n)
                    logs[first : first + n] += total / np.maximum(np.bincount(rows[part], minlength=n), 1)
            for first, count, buckets, rows in _word_features(batch.column("text")):
                found = np.bincount(rows, weights=toxic_words[buckets], minlength=len(count))
                toxicity[first : first + len(count)] = found / np.maximum(count, 1)
                letters[first : first + len(count)] = count
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column("doc_id"), "log_weight": logs, "toxicity": toxicity, "blank": letters == 0}
            )

    return map_texts(docs.select("doc_id", "text"), weigh, "doc_id long, log_weight double, toxicity double, blank boolean")


def _labelled(labels: DataFrame) -> DataFrame:
    """(doc_id, good, toxic, target) of at most ``SAMPLE`` labelled documents, drawn by a
    hash of their ids. The worse of several labels holds; target text is good and not toxic."""
    toxic = F.max("toxic") == 1 if "toxic" in labels.columns else F.lit(None).cast("boolean")
    return (
        labels.groupBy("doc_id")
        .agg((F.min("quality") == 1).alias("good"), toxic.alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(SAMPLE)
        .withColumn("target", F.coalesce(F.col("good") & ~F.coalesce("toxic", F.lit(False)), F.lit(False)))
    )


def gumbel_noise(seed: Column) -> Column:
    """Noise that follows from doc_id and a seed. Of documents with log weights, the one
    with the largest sum of both is a draw in proportion to the weights."""
    uniform = F.xxhash64("doc_id", seed).cast("double") / 2.0**64 + 0.5
    return -F.log(-F.log(F.least(F.greatest(uniform, F.lit(1e-12)), F.lit(1 - 1e-12))))


def resample(docs: DataFrame, labels: DataFrame, share: float = 1.0, seed: int = 0) -> DataFrame:
    """Every document with its log_weight, its noisy key and whether it was drawn:
    doc_id, log_weight, key, selected.

    Junk, toxic and blank documents are never drawn. The limits are the log weight that best
    divides the documents labelled good from those labelled bad, and the toxicity that best
    divides the toxic ones from the others. Each side counts by its shares, so neither a
    single odd label nor the number of labels moves a limit much. Without bad labels the
    limit is the least log weight of a good document; without good labels all documents
    weigh the same, and only toxic and blank ones are rejected.

    ``share`` of the others are drawn: those with the k largest keys, k rounded up. The
    default keeps them all. A draw can be repeated with the same seed. Equal keys go by
    doc_id; each repeat of a row counts."""
    labelled = stored(_labelled(labels), "importance-labels")
    weights = importance_weights(docs, labelled.select("doc_id", "target", "toxic"))
    keyed = stored(weights.withColumn("key", F.col("log_weight") + gumbel_noise(F.lit(seed))), "importance-keys")
    known = keyed.join(F.broadcast(labelled), "doc_id").select("log_weight", "toxicity", "good", "toxic").toPandas()
    bad, good = (known.log_weight[known.good.eq(x)].to_numpy() for x in (False, True))
    least = dividing_value(bad, good) if len(bad) else good.min(initial=np.inf)
    most = dividing_value(*(known.toxicity[known.toxic.eq(x)].to_numpy() for x in (False, True)))
    fit = ~F.col("blank")
    if least is not None and len(good):
        fit &= F.col("log_weight") >= float(least)
    if most is not None:
        fit &= F.col("toxicity") <= most
    if share < 1:
        k = math.ceil(share * keyed.filter(fit).count())
        ranked = keyed.withColumn("_rejected", (~fit).cast("int")).withColumn("_down", -F.col("key"))
        keyed = consecutive_numbers(ranked, ["_rejected", "_down", "doc_id"], "_place")
        fit &= F.col("_place") <= k
    return keyed.select("doc_id", "log_weight", "key", fit.alias("selected"))
