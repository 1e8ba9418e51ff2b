"""Benchmark passages in documents, found by spaced seeds.

A seed hashes a window of words but skips the positions its mask leaves out, so a
replaced word there does not hide the match. Seeds of benchmark items and documents
are joined; around each hit the item is laid over the document, and the words that
agree are counted. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetdesk.llm.common import stored

#: Word positions each mask looks at. However the words that agree are placed, one of the
#: masks fits where at most a fifth of an item is replaced, and in items of up to 23 words
#: wherever ``WORDS`` agree.
MASKS = ((0, 1, 2), (0, 2, 3))

#: Words that must agree: this many, or this share of a shorter item; all of an item of
#: fewer than ``LOOSE`` words.
WORDS = 13
SHARE = 0.8
LOOSE = 9

#: Largest tables that are broadcast, in rows; larger ones are joined by shuffling.
BROADCAST_SEEDS = 1_000_000
BROADCAST_ITEMS = 20_000


def word_array(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _seeds(df: DataFrame, key: str, masks: tuple[tuple[int, ...], ...]) -> DataFrame:
    """(key, _at, _seed) for every window of every mask; _at counts from 0."""
    hashed = df.select(key, F.transform("_words", lambda w: F.xxhash64(w)).alias("_h"))

    def windows(mask: tuple[int, ...]) -> Column:
        last = F.size("_h") - 1 - mask[-1]
        starts = F.when(last >= 0, F.sequence(F.lit(0), F.greatest(last, F.lit(0)))).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(F.lit(str(mask)), *(F.get("_h", i + k) for k in mask)))

    parts = F.array(*(windows(mask) for mask in masks))
    return hashed.select(key, F.explode(parts).alias("_all")).select(key, F.posexplode("_all").alias("_at", "_seed"))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items that stand in a document: doc_id, item_id, first_word (where the
    item's start falls, negative if cut off), matched_words, item_words; the best place
    per document and item.

    An item stands in a document when, laid over it without gaps, at least ``WORDS``
    words agree, or ``SHARE`` of an item that is shorter. An item of fewer than ``LOOSE``
    words must stand there in full. Items without words, and null and empty texts, hold
    nothing. Repeated rows count once; other columns are ignored."""
    items = stored(
        benchmark.select("item_id", word_array(F.col("text")).alias("_words")).filter(F.size("_words") > 0).distinct(),
        "benchmark-items",
    )
    size = F.size("_words")
    tiny = [tuple(range(n)) for n in (1, 2) if not items.filter(size == n).isEmpty()]
    seeds = _seeds(items.filter(size > 2), "item_id", MASKS)
    for mask in tiny:
        seeds = seeds.union(_seeds(items.filter(size == len(mask)), "item_id", (mask,)))
    seeds = stored(seeds.withColumnRenamed("_at", "_from"), "benchmark-seeds")
    few_seeds, few_items = seeds.count() <= BROADCAST_SEEDS, items.count() <= BROADCAST_ITEMS
    words = docs.select("doc_id", word_array(F.col("text")).alias("_words"))
    hits = stored(
        _seeds(words, "doc_id", (*MASKS, *tiny))
        .join(F.broadcast(seeds) if few_seeds else seeds, "_seed")
        .select("doc_id", "item_id", (F.col("_at") - F.col("_from")).alias("first_word"))
        .distinct(),
        "benchmark-hits",
    )
    longest = items.agg(F.max(size)).first()[0] or 0
    places = hits.groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "first_word")).alias("_places"))

    def laid(text_words: Column) -> Column:
        def piece(place: Column) -> Column:
            start = F.greatest(place["first_word"], F.lit(0))
            return F.struct(
                place["item_id"].alias("item_id"),
                place["first_word"].alias("first_word"),
                F.slice(text_words, start + 1, F.lit(longest)).alias("_laid"),
            )

        return F.transform("_places", piece)

    # Inside a function over a one-element array, a text is split once for all its places.
    pieces = F.flatten(F.transform(F.array(word_array(F.col("text"))), laid))
    item = F.slice("_words", F.greatest(-F.col("first_word"), F.lit(0)) + 1, size)
    agree = F.size(F.filter(F.zip_with("_laid", item, lambda a, b: F.coalesce(a == b, F.lit(False))), lambda same: same))
    needed = F.when(F.col("item_words") < LOOSE, F.col("item_words")).otherwise(
        F.least(F.lit(WORDS), F.ceil(SHARE * F.col("item_words")))
    )
    best = F.max(F.struct("matched_words", (-F.col("first_word")).alias("_back"), "item_words"))
    return (
        docs.select("doc_id", "text")
        .join(places, "doc_id")
        .select("doc_id", F.inline(pieces))
        .join(F.broadcast(items) if few_items else items, "item_id")
        .select("doc_id", "item_id", "first_word", agree.alias("matched_words"), size.alias("item_words"))
        .filter(F.col("matched_words") >= needed)
        .groupBy("doc_id", "item_id")
        .agg(best.alias("_best"))
        .select("doc_id", "item_id", (-F.col("_best._back")).alias("first_word"), "_best.matched_words", "_best.item_words")
    )
