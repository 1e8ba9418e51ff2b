"""Spelling variants: words of a corpus that differ by one letter, and the form each stands for.

All words lie in a trie whose nodes are hashes of beginnings. A state (word, node, rest,
edits) says that the word, with so many edits, leads to the node and still has its rest to
match. Words start unedited at each place in their second half, where few branches are
left, and take an edge with another letter there; the frontier of edited states then joins
the trie's edges level by level. An edge after the edit spans a power of two of letters,
so a rest of n letters takes as many levels as n has binary ones. States without a rest
whose node ends a word are neighbours. Edits in a word's first half are found the same way
among the words written backwards.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetdesk.llm.common import join_shuffled, stored
from fleetdesk.llm.textarrays import mix, range_hashes, sequence_sums

#: Words a task counts before it passes them on.
COUNTED_WORDS = 200_000

#: Letters of the words that are laid out at once.
LAID_OUT_LETTERS = 1 << 17

_LETTERS = re.compile("[a-zÀ-ÿ]+")

_PLACES = (
    "word_id long, backwards boolean, place int, length int, node long, letter int, "
    "rest array<long>, after_rest long, later array<long>, after_later long"
)


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n): every maximal run of Latin letters of the texts, A-Z lower-cased."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_pydict(
                {"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())}
            )
            counts.clear()
            return batch

        for batch in batches:
            for text in batch.column("text").cast(pa.large_binary()):
                if text.is_valid:
                    counts.update(_LETTERS.findall(text.as_py().lower().decode()))
                    if len(counts) > COUNTED_WORDS:
                        yield rows()
        yield rows()

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _blocks(sums: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Each range cut into blocks of falling powers of two: their hashes as lists, and where
    the first block ends (or the range, if it is empty)."""
    left = end - begin
    bits = np.arange(max(1, int(left.max(initial=1)).bit_length()))[::-1]
    offsets = np.concatenate([[0], np.cumsum(sum((left >> b) & 1 for b in bits))])
    hashes = np.zeros(offsets[-1], np.int64)
    at, slot, first = begin.copy(), offsets[:-1].copy(), begin.copy()
    for b in bits:
        chosen = np.flatnonzero((left >> b) & 1)
        hashes[slot[chosen]] = range_hashes(sums, at[chosen], at[chosen] + (1 << b)).view(np.int64)
        fresh = chosen[at[chosen] == begin[chosen]]
        at[chosen] += 1 << b
        slot[chosen] += 1
        first[fresh] = at[fresh]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hashes)), first


def _lay_out(words: list[str], backwards: bool) -> pa.RecordBatch:
    """A row per word and place in its second half, its end included."""
    text = "".join(w[::-1] if backwards else w for w in words)
    letters = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
    length = np.array([len(w) for w in words])
    begin = np.concatenate([[0], np.cumsum(length)[:-1]])
    sums = sequence_sums(mix(letters.astype(np.uint64), seed=1 + backwards))

    from_place = np.maximum(length - 1, 0) // 2
    count = length + 1 - from_place
    word = np.repeat(np.arange(len(words)), count)
    place = np.arange(len(word)) - np.repeat(np.cumsum(count) - count, count) + from_place[word]
    at, start, end = begin[word] + place, begin[word], begin[word] + length[word]

    def nodes(places: np.ndarray) -> np.ndarray:
        return (range_hashes(sums, start, places) ^ np.uint64(backwards)).view(np.int64)

    rest, rest_end = _blocks(sums, at, end)
    later, later_end = _blocks(sums, np.minimum(at + 1, end), end)
    columns = [
        nodes(end),
        np.full(len(word), backwards),
        place.astype(np.int32),
        length[word].astype(np.int32),
        nodes(at),
        np.where(at < end, np.append(letters, 0)[at], -1).astype(np.int32),
        rest,
        nodes(rest_end),
        later,
        nodes(later_end),
    ]
    names = ["word_id", "backwards", "place", "length", "node", "letter", "rest", "after_rest", "later", "after_later"]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)


def _places(words: DataFrame, *columns: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            waiting, letters = [], 0
            for word in [*batch.column("word").to_pylist(), None]:
                if waiting and (word is None or letters + len(word) > LAID_OUT_LETTERS):
                    for backwards in (False, True):
                        yield _lay_out(waiting, backwards).select(columns)
                    waiting, letters = [], 0
                if word is not None:
                    waiting.append(word)
                    letters += len(word)

    kinds = dict(part.split(" ") for part in _PLACES.split(", "))
    return words.select("word").mapInArrow(run, ", ".join(f"{c} {kinds[c]}" for c in columns))


def _word_ids(words: DataFrame) -> DataFrame:
    """(word, word_id): the node at which each word ends, in both directions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").to_pylist()
            length = np.array([len(w) for w in words], np.int64)
            end = np.cumsum(length)
            for backwards in (False, True):
                text = "".join(w[::-1] if backwards else w for w in words)
                letters = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
                sums = sequence_sums(mix(letters, seed=1 + backwards))
                ids = (range_hashes(sums, end - length, end) ^ np.uint64(backwards)).view(np.int64)
                yield pa.RecordBatch.from_pydict({"word": batch.column("word"), "word_id": ids})

    return words.select("word").mapInArrow(run, "word string, word_id long")


def near_words(words: DataFrame) -> DataFrame:
    """(word, near): every pair of the distinct ``words`` that one inserted, deleted or
    replaced code point turns into each other, in both orders."""
    empty = F.lit(0).cast("long")

    # Edges that take one letter, whichever it is, and the block behind it.
    edges = (
        _places(words, "node", "letter", "later", "after_later")
        .filter("letter >= 0")
        .groupBy("node", F.coalesce(F.get("later", F.lit(0)), empty).alias("block"))
        .agg(F.collect_set(F.struct("letter", F.col("after_later").alias("next"))).alias("branches"))
    )
    # From each place, either another letter stands in for the word's own or it comes before it.
    # The larger letter replaces the smaller; the other order follows from this one.
    unedited = _places(words, "word_id", "backwards", "place", "length", "node", "letter", "rest", "later").filter(
        "place >= IF(backwards, length - length DIV 2, length DIV 2)"
    )
    first = unedited.select(
        "word_id",
        "node",
        "letter",
        F.explode(
            F.array(
                F.struct(F.lit(True).alias("added"), F.col("rest")),
                F.struct(F.lit(False).alias("added"), F.col("later").alias("rest")),
            )
        ).alias("edit"),
    ).filter("edit.added OR letter >= 0")
    blocks = first.withColumn("block", F.coalesce(F.get("edit.rest", F.lit(0)), empty))
    frontier = stored(
        join_shuffled(blocks, edges, ["node", "block"])
        .select("word_id", "letter", "edit", F.explode("branches").alias("branch"))
        .filter("IF(edit.added, branch.letter != letter, branch.letter > letter)")
        .select("word_id", F.col("branch.next").alias("node"), F.col("edit.rest").alias("rest")),
        "spelling-frontier",
    )
    ended, level = [], 1
    while True:
        ended.append(frontier.filter(F.size("rest") <= level).select("word_id", "node"))
        going = frontier.filter(F.size("rest") > level)
        if going.isEmpty():
            break
        steps = _places(words, "node", "rest", "after_rest").select(
            "node", F.get("rest", F.lit(0)).alias("block"), F.col("after_rest").alias("next")
        )
        frontier = stored(
            join_shuffled(going.withColumn("block", F.get("rest", F.lit(level))), steps, ["node", "block"])
            .select("word_id", F.col("next").alias("node"), "rest")
            .distinct(),
            "spelling-frontier",
        )
        level += 1
    ids = stored(_word_ids(words), "spelling-ids")
    found = join_shuffled(reduce(DataFrame.unionByName, ended), ids.select("word", "word_id"), "word_id")
    pairs = (
        join_shuffled(found, ids.select(F.col("word").alias("near"), F.col("word_id").alias("node")), "node")
        .filter(F.levenshtein("word", "near", 1) == 1)
        .select("word", "near")
    )
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near"))).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the last form that each word leads to. Every round doubles the steps
    taken, and forms grow more frequent, so this ends."""
    reached = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = join_shuffled(reached, onward, "root", "left")
        further = stored(joined.select("word", F.coalesce("further", "root").alias("root"), "further"), "spelling-roots")
        reached = further.drop("further")
        if further.filter("further IS NOT NULL").isEmpty():
            return reached


def spelling_groups(docs: DataFrame, letters: int = 5, occurrences: int = 3, factor: int = 2) -> DataFrame:
    """The words of the texts with at least so many ``letters`` and ``occurrences``, each with
    the word it is probably a misspelling of: word, form, root, n, n_near, form_n.

    Two words are near if one inserted, deleted or replaced code point turns one into the
    other. A word's form is its most frequent near word (the smallest in code-point order,
    if several are), where that is ``factor`` times as frequent (2 or more); otherwise null. ``root`` is the
    end of the chain of forms, the word itself if it has none. ``n_near`` counts near words.

    Words are maximal runs of A-Z, a-z and U+00C0 to U+00FF; only A-Z are lower-cased. Null and
    empty texts have none, repeated rows count again, an empty table gives no rows, and other
    columns are ignored. Words may be of any length."""
    words = stored(count_words(docs).filter((F.char_length("word") >= letters) & (F.col("n") >= occurrences)), "words")
    near = join_shuffled(near_words(words), words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    known = stored(
        join_shuffled(words, best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "best.near", (-F.col("best.rank")).alias("near_n")
        ),
        "spelling-forms",
    )
    frequent = F.col("near_n") >= factor * F.col("n")
    forms = known.select(
        "word", "n", "n_near", F.when(frequent, F.col("near")).alias("form"), F.when(frequent, F.col("near_n")).alias("form_n")
    )
    rooted = join_shuffled(forms, _roots(forms.filter("form IS NOT NULL")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
