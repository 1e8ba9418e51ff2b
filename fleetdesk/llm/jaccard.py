"""Documents whose word shingles overlap almost entirely.

Two sets with a Jaccard similarity of at least t share a token among the first
(1 - t) * n + 1 of each, whatever the order of all tokens. Candidates must pass this
for several orders at once: tokens by one hash and by another, in each case rare ones
first. Only pairs that pass are compared in full.

Equal sets are joined first and stand for one. Most documents of a large group are
then linked through one member of each shared token; what remains to compare are
pairs between groups, so a large group never gives all its pairs. Pairs only count
there if their parity sketches allow the similarity: each token flips one bit of its
set's sketch, so two sets differ by at least as many tokens as their sketches by bits.
A short sketch of fixed size is compared while pairs are formed, then a long one with a
bit or more per token, which leaves little but true links. Texts move for those alone.

A long set would fill a short sketch, so it is split into parts by a hash of the tokens.
If two sets are similar, then so are their tokens in at least one part.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetdesk.llm.common import map_texts, stored
from fleetdesk.llm.components import connected_components
from fleetdesk.llm.textarrays import mix, shingles, text_slices

#: Counters that tell frequent shingles from rare ones. Any counts give right results.
COUNTERS = 1 << 22

#: Bytes of text whose shingles are in memory at once.
SLICE = 1 << 18

#: 64-bit words of the short parity sketch.
SKETCH_WORDS = 8

#: Most tokens of a part on average.
PART_TOKENS = 512


def _set_slices(batch: pa.RecordBatch, column: str, size: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Rows of a batch with the distinct shingle hashes of each text, a slice at a time."""
    for first, data, offsets in text_slices(batch.column(column), SLICE):
        rows, hashes = shingles(data, offsets, size)
        parts = np.split(hashes, np.searchsorted(rows, np.arange(1, len(offsets) - 1)))
        yield batch.slice(first, len(offsets) - 1), [np.unique(part) for part in parts]


def _sets(batch: pa.RecordBatch, column: str, size: int) -> Iterator[np.ndarray]:
    for _, sets in _set_slices(batch, column, size):
        yield from sets


def _signatures(docs: DataFrame, size: int) -> DataFrame:
    """One row per document (doc_id, n, and two sums that tell its set), and one per task
    and frequent counter (doc_id null)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(COUNTERS, dtype=np.int64)
        for rows, sets in (x for batch in batches for x in _set_slices(batch, "text", size)):
            np.add.at(seen, (np.concatenate(sets) & np.uint64(COUNTERS - 1)).astype(np.int64), 1)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": rows.column("doc_id").cast(pa.int64()),
                    "n": pa.array([len(s) for s in sets], pa.int64()),
                    "a": pa.array([int(mix(s, 1).sum().view(np.int64)) for s in sets], pa.int64()),
                    "b": pa.array([int(mix(s, 2).sum().view(np.int64)) for s in sets], pa.int64()),
                }
            )
        often = np.flatnonzero(seen >= max(4, 2 * seen.mean()))
        empty = pa.nulls(len(often), pa.int64())
        yield pa.RecordBatch.from_pydict({"doc_id": empty, "n": empty, "a": often, "b": seen[often]})

    return map_texts(docs.select("doc_id", "text"), run, "doc_id long, n long, a long, b long")


def _frequency(signatures: DataFrame) -> np.ndarray:
    """Per counter, the power of two by which it exceeds the average: 0 for most. At most
    a quarter of the counters can exceed it fourfold."""
    total = signatures.filter("doc_id IS NOT NULL").agg(F.sum("n")).first()[0] or 0
    counts = signatures.filter("doc_id IS NULL").groupBy("a").agg(F.sum("b").alias("b"))
    often = counts.filter(F.col("b") >= max(8, 4 * total / COUNTERS)).toArrow().to_pandas()
    levels = np.zeros(COUNTERS, dtype=np.uint8)
    levels[often.a.to_numpy(np.int64)] = np.log2(often.b.to_numpy(float)).astype(np.uint8) + 1
    return levels


def _parity(tokens: np.ndarray) -> np.ndarray:
    """A bit per token or more, packed into bytes: each token flips the one its hash names."""
    width = max(64, 1 << (max(len(tokens), 1) - 1).bit_length())
    places = (mix(tokens, 13) & np.uint64(width - 1)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=width) & 1).astype(np.uint8))


def _folded(sketch: np.ndarray, size: int) -> np.ndarray:
    """The sketch that the same set has at a smaller power of two of bytes."""
    return np.bitwise_xor.reduce(sketch.reshape(-1, size), axis=0)


def _parts(sets: list[np.ndarray], least: Fraction, orders: list[np.ndarray]) -> pa.Array:
    """Per set its parts: size, parity sketch and first tokens under an order. Two sets are
    compared in as many parts as the larger needs, so a set just below a limit has the
    parts of the next one as well. Tokens are scrambled by the number of parts, which
    keeps the two kinds from meeting."""
    largest = [len(s) * least.denominator // least.numerator for s in sets]
    depth = [range(_depth(len(s)), _depth(m) + 1) if m else range(0) for s, m in zip(sets, largest, strict=True)]
    which = [(i, d) for i, depths in enumerate(depth) for d in depths]
    first = np.concatenate([[0], np.cumsum([1 << d for _, d in which])]).astype(np.int64)
    if not which:
        part, tokens, order = np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    else:
        halves = [(mix(sets[i], 14) & np.uint64((1 << d) - 1)).astype(np.int64) for i, d in which]
        part = np.concatenate([at + h for at, h in zip(first, halves, strict=False)])
        tokens = np.concatenate([mix(sets[i], 20 + d) for i, d in which])
        order = np.concatenate([orders[i] for i, _ in which])
    width = 64 * SKETCH_WORDS
    bits = np.bincount(part * width + (tokens & np.uint64(width - 1)).astype(np.int64), minlength=int(first[-1]) * width)
    sketches = np.packbits((bits & 1).astype(np.uint8)).view(np.int64)
    sizes = np.bincount(part, minlength=int(first[-1]))
    wanted = np.where(sizes > 0, sizes - -(-sizes * least.numerator // least.denominator) + 1, 0)
    ranked = np.lexsort((order, part))
    place = np.arange(len(part)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    chosen = tokens[ranked[place < np.repeat(wanted, sizes)]].view(np.int64)
    ends = np.concatenate([[0], np.cumsum(wanted)])
    fields = [
        pa.array(sizes, pa.int64()),
        pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * SKETCH_WORDS, pa.int32()), pa.array(sketches)),
        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(chosen)),
    ]
    count = [sum(1 << d for d in depths) for depths in depth]
    parts = pa.StructArray.from_arrays(fields, names=["n", "sketch", "tokens"])
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(count)]), pa.int32()), parts)


def _depth(size: int) -> int:
    """How often a set of this size is halved."""
    return max(0, (-(-size // PART_TOKENS) - 1).bit_length())


def _prefixes(docs: DataFrame, size: int, least: Fraction, levels: np.ndarray) -> DataFrame:
    """(doc_id, n, long_sketch, parts, second): each set's long parity sketch, its parts with
    their first tokens under one order, and its own first tokens under another."""
    shared = docs.sparkSession.sparkContext.broadcast(levels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, sets in (x for batch in batches for x in _set_slices(batch, "text", size)):
            level = [shared.value[(s & np.uint64(COUNTERS - 1)).astype(np.int64)].astype(np.uint64) << np.uint64(56) for s in sets]
            orders = [[x | (mix(s, seed) >> np.uint64(8)) for s, x in zip(sets, level, strict=True)] for seed in (11, 12)]
            count = [len(s) - -(-len(s) * least.numerator // least.denominator) + 1 for s in sets]
            second = [s[np.argsort(x)[:k]].view(np.int64) for s, x, k in zip(sets, orders[1], count, strict=True)]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": rows.column("doc_id").cast(pa.int64()),
                    "n": pa.array([len(s) for s in sets], pa.int64()),
                    "long_sketch": pa.array([_parity(s).tobytes() for s in sets], pa.binary()),
                    "parts": _parts(sets, least, orders[0]),
                    "second": pa.array(second, pa.list_(pa.int64())),
                }
            )

    part = "struct<n: long, sketch: array<long>, tokens: array<long>>"
    schema = f"doc_id long, n long, long_sketch binary, parts array<{part}>, second array<long>"
    return map_texts(docs.select("doc_id", "text"), run, schema)


def _may_link(x: str, y: str, least: Fraction) -> Column:
    """Whether two parts could reach the similarity, by their sizes and sketches. They may
    differ by (1 - t) / (1 + t) of their joint size."""
    n, m = F.col(f"{x}n"), F.col(f"{y}n")
    sizes = F.least(n, m) * least.denominator >= F.greatest(n, m) * least.numerator
    bits = [F.bit_count(F.get(f"{x}sketch", F.lit(k)).bitwiseXOR(F.get(f"{y}sketch", F.lit(k)))) for k in range(SKETCH_WORDS)]
    apart = sum(bits[1:], bits[0])
    return sizes & (apart * (least.denominator + least.numerator) <= (n + m) * (least.denominator - least.numerator))


def _close(pairs: DataFrame, least: Fraction) -> DataFrame:
    """The (a, b) pairs whose long sketches allow the similarity, too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("n").to_numpy()
            keep = []
            for x, y, n in zip(batch.column("a_long"), batch.column("b_long"), sizes, strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint8), np.frombuffer(y.as_buffer(), np.uint8)
                size = min(len(x), len(y))
                apart = int(np.bitwise_count(_folded(x, size) ^ _folded(y, size)).sum())
                keep.append(apart * (least.denominator + least.numerator) <= int(n) * (least.denominator - least.numerator))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.select("a", "b", "a_long", "b_long", "n").mapInArrow(run, "a long, b long")


def _linked(pairs: DataFrame, docs: DataFrame, size: int, least: Fraction) -> DataFrame:
    """The (a, b) pairs whose sets are similar enough, compared in full."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = zip(_sets(batch, "text_a", size), _sets(batch, "text_b", size), strict=True)
            keep = []
            for x, y in sides:
                common = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(common * least.denominator >= (len(x) + len(y) - common) * least.numerator)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = stored(docs.join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "candidate-texts")
    a, b = (texts.select(F.col("doc_id").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
    both = pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b")
    return stored(map_texts(both, run, "a long, b long"), "links")


def _across(members: DataFrame, least: Fraction) -> DataFrame:
    """(a, b) pairs of different groups that share a token and may be similar there. Sizes
    fall into bands so wide that similar parts lie in the same or in neighbouring ones; the
    smaller part of a pair looks into its own band and the next, with fewer tokens, as it
    may hold no more than (1 - t) / (1 + t) of its own that the larger lacks."""
    width = max(1.001 * math.log(1 / least), 1e-6)
    members = members.withColumn("band", F.floor(F.log("n") / width))
    early = F.col("place") * (least.denominator + least.numerator) <= F.col("n") * (least.denominator - least.numerator)
    smaller = members.filter(early).withColumn("band", F.explode(F.array("band", F.col("band") + 1)))
    ordered = F.struct("x.n", "x.doc_id") < F.struct("y.n", "y.doc_id")
    keys = (F.col("x.token") == F.col("y.token")) & (F.col("x.band") == F.col("y.band"))
    pairs = smaller.alias("x").join(members.alias("y"), keys & (F.col("x.g") != F.col("y.g")) & ordered & _may_link("x.", "y.", least))
    return pairs.select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))


def similar_documents(docs: DataFrame, size: int = 5, similarity: float = 0.8) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``similarity`` between
    their sets of ``size``-word shingles: doc_id, n_shingles, component_id (the smallest
    doc_id that links lead to).

    Words are runs of non-white-space, A-Z lower-cased. A text with fewer words is one
    shingle; a null text or one without words has none and is linked with nothing. Rows
    without doc_id are left out; a repeated doc_id should hold equal texts."""
    least = Fraction(similarity).limit_denominator(1000)
    docs = docs.filter(F.col("doc_id").isNotNull()).select("doc_id", "text")
    signatures = stored(_signatures(docs, size), "shingle-sets")
    members = signatures.filter("doc_id IS NOT NULL")
    classes = members.filter("n > 0").groupBy("n", "a", "b").agg(F.min("doc_id").alias("first_id"))
    prefixes = stored(
        _prefixes(docs, size, least, _frequency(signatures)).join(
            classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi"
        ).dropDuplicates(["doc_id"]),
        "shingle-prefixes",
    )
    parts = prefixes.select("doc_id", F.posexplode("parts").alias("part", "p"))
    tokens = parts.select("doc_id", "part", F.posexplode("p.tokens").alias("place", "token"))
    shared = tokens.groupBy("token").agg(F.min("doc_id").alias("leader"), F.count("*").alias("c")).filter("c > 1")
    buckets = stored(tokens.join(shared.drop("c"), "token"), "shared-shingles")

    def passing(pairs: DataFrame) -> DataFrame:
        """Pairs that could be similar and also share a first token under the second order."""

        def sides(pairs: DataFrame, *columns: str) -> DataFrame:
            for x in ("a", "b"):
                pairs = pairs.join(prefixes.select(F.col("doc_id").alias(x), *(F.col(c).alias(f"{x}_{c}") for c in columns)), x)
            return pairs

        both = sides(pairs.distinct(), "n", "long_sketch")
        both = both.withColumn("n", F.col("a_n") + F.col("b_n")).withColumnsRenamed({"a_long_sketch": "a_long", "b_long_sketch": "b_long"})
        near = stored(_close(both, least), "close-pairs")
        return stored(sides(near, "second").filter(F.arrays_overlap("a_second", "b_second")).select("a", "b"), "candidate-pairs")

    stars = passing(buckets.filter("leader != doc_id").select(F.col("leader").alias("a"), F.col("doc_id").alias("b")))
    links = _linked(stars, docs, size, least)
    groups = connected_components(links)
    group = F.coalesce("component", "doc_id")
    placed = buckets.join(groups, F.col("doc_id") == F.col("node"), "left").select("token", "place", "doc_id", "part", group.alias("g"))
    mixed = placed.groupBy("token").agg(F.min("g").alias("low"), F.max("g").alias("high")).filter("low != high")
    sketches = parts.select("doc_id", "part", "p.n", "p.sketch")
    open_buckets = stored(placed.join(mixed.select("token"), "token").join(sketches, ["doc_id", "part"]), "open-shingles")
    rest = passing(_across(open_buckets, least).join(stars, ["a", "b"], "left_anti"))
    every = links.unionByName(_linked(rest, docs, size, least))
    component = connected_components(every)
    return (
        members.join(classes, ["n", "a", "b"], "left")
        .join(component, F.col("first_id") == F.col("node"), "left")
        .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "first_id", "doc_id").alias("component_id"))
    )
