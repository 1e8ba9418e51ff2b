"""Spelling groups, ranked search and passage removal against brute force on invented texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest

from fleetdesk.llm import lexical
from fleetdesk.llm.lexical import rank_documents
from fleetdesk.llm.passages import remove_passages
from fleetdesk.llm.spelling import near_words, spelling_groups

SYLLABLES = ["ka", "lo", "mi", "ru", "se", "to", "ve", "én", "sto", "li"]


def make_docs(spark, texts):
    """Documents with columns that clash with names used inside the operators."""
    rows = [(i, t, 1, "x", 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n long, word string, item_id long")


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected_groups(texts):
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").encode().lower().decode()))
    counts = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    close = {w: [v for v in counts if near(w, v)] for w in counts}
    form = {w: min(close[w], key=lambda v: (-counts[v], v)) for w in counts if close[w]}
    form = {w: f for w, f in form.items() if counts[f] >= 2 * counts[w]}
    rows = set()
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, n, len(close[w]), counts.get(form.get(w))))
    return rows


def test_spelling_groups(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 6))) for _ in range(60)]
    words += ["aaaaa", "aaaaaa", "aaaaaaa", "baaaaa", "aaaaab", "÷×aaaa"]
    for word in words[:50]:
        at = rng.randrange(len(word))
        words += [word[:at] + word[at + 1 :], word[:at] + rng.choice("aeziÀ") + word[at:], word[:at] + "q" + word[at + 1 :]]
    texts = [" ".join(w.capitalize() for w in words for _ in range(rng.choice([1, 3, 3, 9, 20])))]
    texts += [None, "", "12 !", texts[0], "z" * 30000 + " " + "y" + "z" * 30000]
    texts += texts[-1:] * 2
    found = spelling_groups(make_docs(spark, texts))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected_groups(texts), key=str)
    assert spelling_groups(make_docs(spark, [])).count() == 0


def test_near_words_of_any_length(spark):
    words = ["a", "b", "ab", "ba", "abc", "abd", "aab", "abb", "xyz", "bc", "c" * 9, "c" * 10, "c" * 4 + "d" + "c" * 4]
    found = {tuple(r) for r in near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert found == {(a, b) for a in words for b in words if near(a, b)}


def test_spelling_joins_are_shuffled(spark, written_plans):
    spelling_groups(make_docs(spark, ["kalomi kalomo kalom " * 3]))
    assert any("SortMergeJoin" in plan for plan in written_plans)
    assert not any("Broadcast" in plan for plan in written_plans)


def expected_ranks(texts, items, k):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))

    docs = {i: Counter(terms(t)) for i, t in enumerate(texts) if terms(t)}
    total, length = len(docs), sum(sum(d.values()) for d in docs.values())
    df = Counter(t for d in docs.values() for t in d)
    rows = set()
    for item, text in items:
        scores = []
        for doc, held in docs.items():
            m = 100 - 75 + (75 * sum(held.values()) * total) // length
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * ((10**9 * held[t]) // (1000 * held[t] + 8 * m))
                for t in terms(text)
                if t in held
            )
            if score:
                scores.append((-score, doc))
        rows |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return rows


@pytest.mark.parametrize("tiles", [None, (3, 2, 4)])
def test_ranked_documents(spark, monkeypatch, tiles):
    if tiles:
        for name, value in zip(("GROUP_ITEMS", "TILE_ITEMS", "TILE_TERMS"), tiles, strict=True):
            monkeypatch.setattr(lexical, name, value)
    rng = random.Random(6)
    pool = ["".join(rng.choices(SYLLABLES, k=2)) for _ in range(60)]
    texts = [" ".join(rng.choices(pool, k=rng.randint(1, 50))) for _ in range(80)]
    texts += [*texts[:15], None, "", " .,", "ÀB c_d 1", pool[0] * 3000, " ".join(pool * 500)]
    items = [(i, " ".join(rng.choices(pool, k=9)).upper().replace("É", "é")) for i in range(6)]
    items += [(9, "Àb; 1 1"), (10, None), (11, ""), (12, "unknown"), (13, " ".join([pool[1]] * 40000))]
    table = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    found = rank_documents(make_docs(spark, texts), table, k=4)
    assert sorted(map(tuple, found.collect())) == sorted(expected_ranks(texts, items, 4))
    assert rank_documents(make_docs(spark, []), table).count() == 0
    assert rank_documents(make_docs(spark, texts), table.limit(0)).count() == 0


def test_equal_scores_rank_by_document(spark):
    docs = make_docs(spark, ["other"] * 30 + ["same words"] * 2000).repartition(7)
    items = spark.createDataFrame([(1, "same")], "item_id long, text string")
    assert [r.doc_id for r in rank_documents(docs, items).orderBy("rank").collect()] == list(range(30, 40))


def test_repeated_passages(spark):
    rng = random.Random(8)
    pool = ["".join(rng.choices(SYLLABLES, k=2)) for _ in range(300)]

    def prose(n):
        return " ".join(rng.choices(pool, k=n))

    base, passage, phrase = prose(150), prose(40), prose(20)
    edited = base.split(" ")
    edited[70] = "changed"
    texts = [base, " ".join(edited), base.replace(" ", "\n\t"), None, "", " \x0b", "one", prose(34), prose(3000)]
    texts += [prose(rng.randint(0, 30)) + f" {passage} " + prose(rng.randint(0, 30)) for _ in range(12)]
    texts += [prose(rng.randint(0, 60)) + f" {phrase} " + prose(rng.randint(0, 60)) for _ in range(40)]
    texts += ["x " * 200, f"{prose(5)} {texts[8]}", " ".join(texts[8].split(" ")[100:135]), "a\xa0b " * 34, "y " * 35, "z " * 36]
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    windows = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    for row in remove_passages(make_docs(spark, texts)).collect():
        w = words[row.doc_id]
        gone = {j for i in range(len(w) - 34) if windows[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        assert (row.n_words, row.n_removed, row.kept) == (len(w), len(gone), kept)
        assert row.n_passages == sum(j - 1 not in gone for j in gone)
        assert row.kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()
    assert remove_passages(make_docs(spark, [])).count() == 0
    once = make_docs(spark, [prose(50)])
    assert [r.n_removed for r in remove_passages(once.union(once)).collect()] == [50, 50]
