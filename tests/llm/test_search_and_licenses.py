"""Ranked search and licence notices against brute force. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from payledger.llm import license_scan, ranked_search
from payledger.llm.license_scan import with_licenses
from payledger.llm.ranked_search import rank_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SHAPE = "doc_id long, text string, n_words string, item string, term int, `a b` string"


def words(text):
    """Words as both operators read them: only A to Z change case."""
    return WORD.findall(re.sub("[A-Z]", lambda found: found[0].lower(), text or ""))


def documents(spark, rows):
    """Rows with further columns whose names the operators might use themselves."""
    return spark.createDataFrame([(*row, "w", "i", 1, "x") for row in rows], SHAPE)


def ranked_plainly(docs, items, k):
    counts = [(doc_id, Counter(words(text))) for doc_id, text in docs]
    texts, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    held = Counter(term for _, c in counts for term in c)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counts:
            length = 25 + 75 * c.total() * texts // max(total, 1)
            score = sum(
                math.floor(1000 * math.log((2 * texts + 2) / (2 * held[term] + 1))) * (10**9 * c[term] // (1000 * c[term] + 8 * length))
                for term in words(text) if c[term]
            )
            if score:
                scores.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_ranks_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "ENTRIES", 400)  # several searches in each task
    monkeypatch.setattr(ranked_search, "PASS", 3000)  # and several passes
    rng = random.Random(7)
    terms = [f"T{n}" for n in range(60)] + ["Été", "É", "漢字", "x y", "the"]
    text = lambda most: " ".join(rng.choices(terms, [1 / (n + 1) for n in range(len(terms) - 1)] + [3], k=rng.randint(1, most)))
    docs = [(n, text(80)) for n in range(900)]
    docs += [(2000 + n, docs[3][1]) for n in range(300)]  # copies: ties go by doc_id
    docs += [(5000, None), (5001, ""), (5002, " .,;[]{} "), (5003, "t1 " * 50_000), (5004, "T1")]
    items = [(n, text(25)) for n in range(150)] + [(900, docs[3][1]), (901, None), (902, "?!"), (903, "nowhere"), (904, "the the the T59")]
    found = rank_documents(documents(spark, docs).repartition(5), spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, rank int"))
    assert sorted(map(tuple, found.collect())) == ranked_plainly(docs, items, 10)


def test_ranks_of_odd_rows(spark):
    items = spark.createDataFrame([(1, "red fox"), (1, "red fox"), (None, "red")], "item_id long, text string")
    docs = [(7, "red fox"), (7, "red fox"), (None, "red fox"), (8, "red hen"), (9, "old hen"), (10, "a b"), (11, "c d")]
    found = sorted(map(tuple, rank_documents(documents(spark, docs), items).select("item_id", "rank", "doc_id").collect()), key=str)
    assert found == sorted([(1, 1, 7), (1, 2, 7), (1, 3, None), (1, 4, 8), (None, 1, 7), (None, 2, 7), (None, 3, 8), (None, 4, None)], key=str)
    assert rank_documents(documents(spark, []), items).count() == 0
    assert rank_documents(documents(spark, docs), items.where("false")).count() == 0


def phrases_plainly(text):
    own, found = words(text), []
    for label, some in license_scan.PHRASES.items():
        for phrase in map(str.split, some):
            found += [(label, at, at + len(phrase)) for at in range(len(own)) if own[at:at + len(phrase)] == phrase]
    return sorted(found)


def notices_plainly(text, notices, share):
    """(label, places where a matching block starts) by comparing every block with every notice."""
    own, found = words(text), []
    for label, some in notices.items():
        for notice in map(words, some):
            wanted, size = set(notice), len(notice)
            starts = {at for at in range(len(own)) if len(wanted & set(own[at:at + size])) >= share * len(wanted) - 1e-9}
            if starts:
                found.append((label, size, starts))
    return found


def test_licences_equal_brute_force(spark):
    notices = {"a": ["one two three four five six seven eight nine ten eleven twelve", "one one two"], "b": ["by rights two cc"]}
    rng = random.Random(3)
    pool = "cc by general public license all rights reserved one two three four five six seven eight nine ten eleven twelve x".split()
    docs = [(n, " ".join(rng.choice((str, str.upper))(w) for w in rng.choices(pool, k=rng.randint(0, 60)))) for n in range(400)]
    docs += [(1000 + n, " ".join(rng.sample(pool[8:20], 12)[:rng.randint(9, 12)])) for n in range(60)]
    docs += [(2000, None), (2001, "CC-BY, cc/by cc byé cc  by"), (2002, "all rights"), (2003, "reserved"), (2004, "cc by " * 30_000)]
    found = {row["doc_id"]: row for row in with_licenses(documents(spark, docs), notices=notices).collect()}
    assert len(found) == len(docs)
    matched = 0
    for doc_id, text in docs:
        row = found[doc_id]
        assert row["n_words"] == len(words(text)) and row["item"] == "i" and row["a b"] == "x"
        got = row["licenses"]
        assert sorted((one["label"], one["start"], one["end"]) for one in got if one["phrase"]) == phrases_plainly(text)
        wanted = notices_plainly(text, notices, license_scan.SHARE) if doc_id != 2004 else []
        own = [one for one in got if not one["phrase"]]
        matched += len(own)
        assert {one["label"] for one in own} == {label for label, _, _ in wanted}
        for one in own:  # each is a matching block
            assert any(label == one["label"] and one["start"] in starts for label, _, starts in wanted)
        for label, size, starts in wanted:  # and each matching block touches a reported one
            assert all(any(one["label"] == label and abs(one["start"] - at) <= len(starts) + size for one in own) for at in starts)
    assert matched > 60
    assert len(found[2004]["licenses"]) == 30_000


def test_notices_are_told_apart(spark):
    texts = {
        "Released under the MIT License.": ["mit"], "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
        "This work is licensed under the GNU General Public License, version 3.": ["gpl", "gpl-3.0"],
        "Licensed under CC BY-NC 4.0.": ["cc-by", "cc-by-nc"], "All rights reserved.": ["reserved"],
        "We released the prisoner under the bridge; his license was void.": [],
    }
    rows = with_licenses(documents(spark, list(enumerate(texts)))).collect()
    assert [sorted({one["label"] for one in row["licenses"]}) for row in sorted(rows, key=lambda row: row["doc_id"])] == list(texts.values())
    assert with_licenses(documents(spark, [])).count() == 0
