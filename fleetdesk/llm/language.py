"""Language identification with a Bloom filter per language, stored bit-sliced.

Training counts the four-byte n-grams of lower-cased labelled texts per language
and keeps those that are typical of it. All languages share one filter: each slot
is a mask with one bit per language, so ANDing the slots of an n-gram gives every
language that holds it. A text's n-grams are counted per language bit, the counts
are corrected for each filter's false positives, and the largest decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetdesk.llm.common import stored
from fleetdesk.llm.textarrays import lower_ascii, mix, text_slices

GRAM = 4
HASHES = 3
UNKNOWN = "und"

#: Slots of the filter and n-grams kept per language: together they fix the model's size.
SLOTS = 1 << 20
PROFILE = 40_000

#: An n-gram belongs to a language where it is at least this share as frequent as in its best one.
TYPICAL = 0.3


def _grams(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, rows, n-gram codes, their rows) per slice; anything but letters counts as one blank."""
    texts = pc.utf8_lower(texts.fill_null("").cast(pa.large_string()))
    around = pa.scalar("  ", pa.large_string())
    texts = pc.binary_join_element_wise(around, texts, around, pa.scalar("", pa.large_string()))
    for first, data, offsets in text_slices(texts):
        b = lower_ascii(data)
        letter = ((b >= 97) & (b <= 122)) | (b >= 128)
        b = np.where(letter, b, 32).astype(np.uint32)
        codes = (b[:-3] << 24) | (b[1:-2] << 16) | (b[2:-1] << 8) | b[3:]
        keep = letter[1:-2] & letter[2:-1]
        ends = offsets[1:-1]
        for k in range(1, GRAM):
            keep[ends - k] = False
        at = np.flatnonzero(keep)
        yield first, len(offsets) - 1, codes[at], np.searchsorted(offsets, at, side="right") - 1


def _slots(codes: np.ndarray) -> np.ndarray:
    """The filter slots of each n-gram, one row per hash function."""
    h = mix(codes.astype(np.uint64))
    return np.stack([(h >> np.uint64(20 * k)) & np.uint64(SLOTS - 1) for k in range(HASHES)]).astype(np.int64)


class LanguageFilter:
    """Languages in order, the slot masks (a word per 64 languages) and false-positive rates."""

    def __init__(self, languages: list[str], members: list[np.ndarray], prior: int):
        self.languages, self.prior = languages, prior
        self.masks = np.zeros((-(-len(languages) // 64), SLOTS), dtype=np.uint64)
        filled = np.zeros(len(languages))
        for k, codes in enumerate(members):
            bit = np.zeros(SLOTS, dtype=bool)
            bit[_slots(codes).ravel()] = True
            self.masks[k // 64][bit] |= np.uint64(1 << (k % 64))
            filled[k] = bit.mean()
        self.false_rate = filled**HASHES

    def holders(self, codes: np.ndarray) -> np.ndarray:
        """Masks of the languages that hold each n-gram."""
        first, *others = _slots(codes)
        found = self.masks[:, first]
        for slots in others:
            found &= self.masks[:, slots]
        return found

    def decide(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        best, scores = np.zeros(len(texts), np.int64), np.zeros(len(texts))
        for first, n, codes, rows in _grams(texts):
            total = np.bincount(rows, minlength=n)
            found = self.holders(codes)
            counts = np.zeros((len(self.languages), n))
            for k, rate in enumerate(self.false_rate):
                has = (found[k // 64] >> np.uint64(k % 64)) & np.uint64(1)
                hits = np.bincount(rows[has.astype(bool)], minlength=n)
                counts[k] = np.maximum(hits - rate * total, 0) / (1 - rate)
            top = np.where(counts.max(axis=0) > 0, counts.argmax(axis=0), self.prior)
            best[first : first + n] = top
            scores[first : first + n] = counts[top, np.arange(n)] / np.maximum(total, 1)
        letters = pc.match_substring_regex(texts.fill_null("").cast(pa.large_string()), r"\p{L}")
        letters = letters.to_numpy(zero_copy_only=False)
        names = [self.languages[k] if ok else UNKNOWN for k, ok in zip(best.tolist(), letters.tolist(), strict=True)]
        return names, np.where(letters, np.clip(scores, 0, 1), 0.0)


def learn_languages(labelled: DataFrame) -> LanguageFilter:
    """A filter learned from every row of (text, lang) with a language.

    N-grams are counted inside the tasks, so only distinct ones are shuffled; at most
    ``PROFILE`` per language come to the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, languages = np.unique(batch.column("lang").to_numpy(zero_copy_only=False), return_inverse=True)
            for first, n, codes, rows in _grams(batch.column("text")):
                keys = languages[first : first + n][rows].astype(np.int64) << 32 | codes
                keys, counts = np.unique(keys, return_counts=True)
                yield pa.RecordBatch.from_pydict(
                    {
                        "lang": pa.array(names[keys >> 32], pa.string()),
                        "gram": pa.array(keys & 0xFFFFFFFF, pa.int64()),
                        "seen": pa.array(counts, pa.int64()),
                    }
                )

    counts = stored(
        labelled.filter(F.col("lang").isNotNull())
        .select("text", "lang")
        .mapInArrow(count, "lang string, gram long, seen long")
        .groupBy("gram", "lang")
        .agg(F.sum("seen").alias("seen")),
        "language-grams",
    )
    totals = {r.lang: r.total for r in counts.groupBy("lang").agg(F.sum("seen").alias("total")).collect()}
    languages = sorted(totals)
    if not languages:
        return LanguageFilter([UNKNOWN], [np.zeros(0, np.int64)], 0)
    share = F.col("seen") / F.create_map(*(F.lit(x) for pair in totals.items() for x in pair))[F.col("lang")]
    best = F.max("share").over(Window.partitionBy("gram"))
    common = Window.partitionBy("lang").orderBy(F.desc("seen"), "gram")
    kept = (
        counts.withColumn("share", share)
        .withColumn("best", best)
        .filter(F.col("share") >= TYPICAL * F.col("best"))
        .withColumn("place", F.row_number().over(common))
        .filter(F.col("place") <= PROFILE)
        .select("lang", "gram")
        .toArrow().to_pandas()
    )
    members = [kept.gram[kept.lang == name].to_numpy() for name in languages]
    return LanguageFilter(languages, members, languages.index(max(languages, key=lambda x: (totals[x], x))))


def identify_languages(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """doc_id, lang_pred and score (the corrected share of a text's n-grams that the
    language holds). A null text or one without letters is ``und`` with score 0;
    a text whose n-grams no filter holds gets the most common language. Repeated rows
    are judged each, and only the text counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = model.decide(batch.column("text"))
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column("doc_id"), "lang_pred": pa.array(names, pa.string()), "score": scores}
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
