"""The highest-scoring documents of a corpus for each text of a query table, by the terms they share.

Scores are whole numbers: a term's weight times its impact in the document, summed over the
query's terms. Tasks compute them as products of dense matrices, a tile of documents by the
vocabulary of a tile of queries, in float64. Every sum stays below 2^53, so it is exact; a
weight too large for that is split over several products.

Queries are taken in groups of bounded size, each sent to all tasks, so any number of them
can be ranked. Every group reads the documents once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetdesk.llm.common import stored
from fleetdesk.llm.textarrays import lower_ascii, prefix_hashes, range_hashes, separator_table, text_slices, words

#: Most queries of a group, and about the most bytes of their texts.
GROUP_ITEMS = 1024
GROUP_BYTES = 4 << 20

#: Documents and queries of a tile, and the terms multiplied at once.
TILE_DOCS = 512
TILE_ITEMS = 64
TILE_TERMS = 4096

#: No term's impact reaches this.
MOST_IMPACT = 1_000_000

#: Terms are runs of ASCII letters and digits and of anything beyond ASCII.
_BREAKS = separator_table(bytes(b for b in range(128) if not chr(b).isalnum()))


class Part(NamedTuple):
    """Weights of some terms (columns of the postings) for a tile of items."""

    first_item: int
    terms: np.ndarray
    weights: np.ndarray


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every term of the rows, repeats included."""
    data = lower_ascii(data)
    starts, ends, rows = words(data, offsets, _BREAKS)
    return rows, range_hashes(prefix_hashes(data), starts, ends)


def _postings(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(doc_id, n, terms, counts) of each document with terms: their number, and which of the
    sorted ``vocabulary`` it holds, how often."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = known.value
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for first, data, offsets in text_slices(batch.column("text")):
                rows, hashes = _terms(data, offsets)
                n = np.bincount(rows, minlength=len(offsets) - 1)
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                hit = vocabulary[at] == hashes
                pairs, counts = np.unique(rows[hit] * len(vocabulary) + at[hit], return_counts=True)
                row, term = np.divmod(pairs, len(vocabulary))
                ends = pa.array(np.searchsorted(row, np.arange(len(n) + 1)), pa.int32())
                columns = {
                    "doc_id": ids[first : first + len(n)],
                    "n": n,
                    "terms": pa.ListArray.from_arrays(ends, pa.array(term, pa.int32())),
                    "counts": pa.ListArray.from_arrays(ends, pa.array(counts, pa.int64())),
                }
                yield pa.RecordBatch.from_pydict(columns).filter(pa.array(n > 0))

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<long>")


def _parts(items: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_items: int) -> list[Part]:
    """The weights, given as one entry per item and term, cut into dense parts whose products
    stay exact."""
    most = (1 << 53) // (MOST_IMPACT * TILE_TERMS)
    parts = []
    for first in range(0, n_items, TILE_ITEMS):
        of_tile = (items >= first) & (items < first + TILE_ITEMS)
        present = np.unique(terms[of_tile])
        for start in range(0, len(present), TILE_TERMS):
            chosen = present[start : start + TILE_TERMS]
            here = of_tile & (terms >= chosen[0]) & (terms <= chosen[-1])
            left = np.zeros((len(chosen), min(TILE_ITEMS, n_items - first)), np.int64)
            left[np.searchsorted(chosen, terms[here]), items[here] - first] = weights[here]
            while left.any():
                some = np.minimum(left, most)
                used = some.any(axis=1)
                parts.append(Part(first, chosen[used], some[used].astype(np.float64)))
                left -= some
    return parts


def _best(found: list[np.ndarray], k: int) -> np.ndarray:
    """Of rows (item, score, doc_id), the ``k`` best of each item."""
    item, score, doc = rows = np.concatenate(found, axis=1)
    order = np.lexsort((doc, -score, item))
    item = item[order]
    return rows[:, order[np.arange(len(item)) - np.searchsorted(item, item) < k]]


def _rank_group(docs: DataFrame, items: pa.Table, k: int) -> DataFrame:
    """(item, score, doc_id): the best documents that each task finds for each row of ``items``."""
    spark = docs.sparkSession
    owner, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for first, data, offsets in text_slices(items["text"]):
        rows, found = _terms(data, offsets)
        owner.append(first + rows)
        hashes.append(found)
    vocabulary, term = np.unique(np.concatenate(hashes), return_inverse=True)
    if not len(vocabulary):
        return spark.createDataFrame([], "item long, score long, doc_id long")
    pairs, repeats = np.unique(np.concatenate(owner) * len(vocabulary) + term, return_counts=True)
    owner, term = np.divmod(pairs, len(vocabulary))

    postings = stored(_postings(docs, vocabulary), "postings")
    total, length = postings.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = postings.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    df = np.zeros(len(vocabulary), np.int64)
    df[holding["term"].to_numpy()] = holding["count"].to_numpy()
    weight = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * int(d) + 1))) for d in df], np.int64)
    held = df[term] > 0
    parts = _parts(owner[held], term[held], (repeats * weight[term])[held], items.num_rows)
    known, n_terms, n_items = spark.sparkContext.broadcast(parts), len(vocabulary), items.num_rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((3, 0), np.int64)
        enough = np.ones(n_items, np.int64)  # a score below this is not among an item's best
        place = np.full(n_terms, -1)
        for batch in batches:
            for start in range(0, batch.num_rows, TILE_DOCS):
                tile = batch.slice(start, TILE_DOCS)
                n = tile.column("n").to_numpy()
                size = pa.compute.list_value_length(tile.column("terms")).to_numpy(zero_copy_only=False)
                doc = np.repeat(np.arange(len(n)), size)
                term, tf = (tile.column(c).flatten().to_numpy() for c in ("terms", "counts"))
                m = 100 - 75 + (75 * n * total) // length
                impact = (1_000_000_000 * tf) // (1000 * tf + 8 * m[doc])
                scores = np.zeros((len(n), n_items), np.int64)
                for part in known.value:
                    place[part.terms] = np.arange(len(part.terms))
                    column = place[term]
                    held = column >= 0
                    impacts = np.zeros((len(n), len(part.terms)))
                    impacts[doc[held], column[held]] = impact[held]
                    place[part.terms] = -1
                    scores[:, part.first_item : part.first_item + part.weights.shape[1]] += (impacts @ part.weights).astype(np.int64)
                row, item = np.nonzero(scores >= enough)
                if len(row):
                    ids = tile.column("doc_id").to_numpy()
                    best = _best([best, np.stack([item, scores[row, item], ids[row]])], k)
                    full = np.flatnonzero(np.bincount(best[0], minlength=n_items) == k)
                    enough[full] = best[1, np.searchsorted(best[0], full, side="right") - 1]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in best], ["item", "score", "doc_id"])

    return postings.mapInArrow(run, "item long, score long, doc_id long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring of all ``docs`` for each row of ``items`` (item_id, text):
    item_id, rank (from 1), doc_id, score. Equal scores rank by doc_id.

    Terms are maximal runs of ASCII letters and digits and characters beyond ASCII, A-Z
    lower-cased. With N documents that have terms, L terms in all of them, and df of them
    holding a term, its weight is floor(1000 ln((2N + 2) / (2df + 1))). A document of n terms, tf of
    them this one, adds weight * (10^9 tf div (1000 tf + 8 (25 + 75 n N div L))) for each time
    that the item has the term. Only scores above 0 count, so an item may have fewer than
    ``k`` documents, or none.

    Null and empty texts have no terms. Documents without doc_id are left out; a repeated one
    ranks again. Repeated rows of ``items`` count once; equal ids with different texts rank apart.
    Empty tables give no rows, and other columns are ignored."""
    spark = docs.sparkSession
    docs = docs.filter(F.col("doc_id").isNotNull()).select("doc_id", "text")
    items = stored(items.filter("text IS NOT NULL").select("item_id", "text").distinct(), "ranked-items")
    count, size = items.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    groups = max(1, math.ceil(count / GROUP_ITEMS), math.ceil(size / GROUP_BYTES))
    found = []
    for group in range(groups):
        chosen = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).toArrow()
        ids = pa.table({"item": np.arange(chosen.num_rows), "item_id": chosen["item_id"]})
        best = _rank_group(docs, chosen, k).join(F.broadcast(spark.createDataFrame(ids)), "item")
        found.append(best.withColumn("group", F.lit(group)))
    order = Window.partitionBy("group", "item").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
