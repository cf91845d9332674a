"""The training-data operators against brute force, exact round trips, and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import itertools
import os
import random
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest

from payledger.llm import chat_format, jaccard_join, neighbours, packing, quality, sharding, simple8b, substring_dedup, token_files, toxicity
from payledger.llm.decontamination import with_leaks
from payledger.llm.tokens import encoder, vocabulary_path

WORDS = [a + b for a in ("ba", "de", "ki", "lo", "mu") for b in ("n", "st", "ra", "t", "vo", "x")]
# Odd on purpose: nulls, blanks, a repeated row, a tie, a long text, signs and other scripts.
ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (5, "one"), (5, "one"), (None, "one"), (6, "a b c d e f " * 9000),
       (7, "\x1b</s> 漢字 İ é'll 5<|endoftext|>"), (8, "A B\vc D")]


def table(spark, rows):
    """Documents with further columns whose names operators might use themselves."""
    shape = "doc_id long, text string, n long, `key` string, leaks string, toxicity string, `a b` string"
    return spark.createDataFrame([(*row, 1, "k", "l", "t", "x") for row in rows], shape)


def texts(count, seed=1, size=60):
    rng = random.Random(seed)
    return [" ".join(rng.choices(WORDS, k=rng.randint(1, size))) for _ in range(count)]


@pytest.mark.parametrize("top", [1, 2, 49408, 2**61, 2**64 - 1])
def test_simple8b_round_trip(top):
    rng = np.random.default_rng(0)
    for size in (0, 1, 59, 60, 61, 4096, 4097, 40000):
        values = rng.integers(0, top, size, dtype=np.uint64)
        words, restarts = simple8b.encode(values)
        assert (simple8b.decode(words, size) == values).all()
        if size > 4096:
            assert (simple8b.decode(words[restarts[1]:restarts[2] if len(restarts) > 2 else None], min(4096, size - 4096))
                    == values[4096:8192]).all()


def test_encoding_by_pieces_equals_the_tokenizer():
    one = encoder(vocabulary_path())
    column = pa.array([text for _, text in ODD] + texts(50) + ["It's WE'LL a×b ÀÉß ½ x²", "a\x85b\xa0c\x1fd"])
    got, want = one.encode(column), one.whole([text or "" for text in column.to_pylist()])
    assert one.by_piece and all((a == b).all() for a, b in zip(got, want))


def test_token_files_hold_all_ids_in_order(spark, tmp_path):
    token_files.write_token_files(table(spark, ODD), str(tmp_path / "t"), vocabulary_path(), end_id=1)
    rows = sorted(token_files.read_token_files(spark, str(tmp_path / "t")).collect(), key=lambda r: (r["doc_id"], r["start"]))
    assert [r["doc_id"] for r in rows] == [1, 2, 3, 4, 5, 5, 6, 7, 8]
    assert [r["start"] for r in rows] == list(itertools.accumulate([0, *(r["n_tokens"] for r in rows[:-1])]))
    assert all(len(r["ids"]) == 4 * r["n_tokens"] and r["ids"][-4:] == b"\1\0\0\0" for r in rows)


def test_token_files_equal_the_tokenizer(spark, tmp_path):
    """Numbers and checksums from the files equal those of the tokenizers library, text by text."""
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(vocabulary_path())
    rows = [(n, text) for n, text in ODD if n not in (5, None)] + [(100 + n, text) for n, text in enumerate(texts(200))]
    token_files.write_token_files(table(spark, rows).repartition(5), f"{tmp_path}/ids", vocabulary_path(), end_id=1)
    got, start = {r["doc_id"]: r for r in token_files.read_token_files(spark, f"{tmp_path}/ids", digest=True).collect()}, 0
    for doc_id, text in sorted(rows):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
        row = got[doc_id]
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_filling_is_as_close_as_any():
    rng = random.Random(3)
    for _ in range(200):
        counts = {rng.randint(1, 12): rng.randint(1, 3) for _ in range(4)}
        room = rng.randint(0, 30)
        sums = {0}
        for length, n in counts.items():
            sums = {s + k * length for s in sums for k in range(n + 1) if s + k * length <= room}
        taken = packing.fill(counts, room)
        assert sum(k * n for k, n in taken.items()) == max(sums) and all(n <= counts[k] for k, n in taken.items())


def test_packing_places_every_id_once(spark):
    rows = packing.pack_documents(table(spark, ODD), vocabulary_path(), window=64, end_id=2).collect()
    for _, own in itertools.groupby(sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])), lambda r: r["sequence_id"]):
        own = list(own)
        assert [r["offset"] for r in own] == list(itertools.accumulate([0, *(r["length"] for r in own[:-1])]))
        assert sum(r["length"] for r in own) <= 64
    assert sum(r["length"] for r in rows) == sum(r["doc_tokens"] for r in rows if r["start"] == 0)
    assert all(zlib.crc32(r["ids"]) == r["ids_crc32"] for r in rows)


def test_repeats_equal_brute_force(spark):
    base = texts(12, seed=5)
    rows = [(n, f"{base[n % 12]} {base[n % 5]} {base[n % 7]}") for n in range(40)]
    split = {n: text.split() for n, text in rows}
    seen: dict[tuple, int] = {}
    for words in split.values():
        for k in range(len(words) - 19):
            seen[tuple(words[k:k + 20])] = seen.get(tuple(words[k:k + 20]), 0) + 1
    got = {r["doc_id"]: r for r in substring_dedup.remove_repeats(table(spark, rows + [(99, None)]), size=20).collect()}
    for n, words in split.items():
        gone = {i for k in range(len(words) - 19) if seen[tuple(words[k:k + 20])] > 1 for i in range(k, k + 20)}
        assert got[n]["n_removed"] == len(gone) and got[n]["text"].split() == [w for i, w in enumerate(words) if i not in gone]
        assert got[n]["a b"] == "x"
    assert got[99]["n_words"] == 0


def test_first_places_of_repeats_stay(spark):
    """With keep_first, what goes from each text equals brute force, also for texts that repeat themselves."""
    rng = random.Random(11)
    passages = [rng.choices(WORDS, k=rng.randint(15, 70)) for _ in range(6)]
    rows = {n: sum((rng.choice((rng.choice(passages), rng.choices(WORDS, k=rng.randint(1, 30)))) for _ in range(rng.randint(1, 5))), [])
            for n in range(80)}
    rows |= {100: ["na"] * 3000, 101: ["na"] * 25 + ["x"], 102: ["a", "b", "c"] * 40}
    first = {}
    for n, words in sorted(rows.items()):
        for k in range(len(words) - 19):
            first.setdefault(tuple(words[k:k + 20]), (n, k))
    docs = table(spark, [(n, " ".join(words)) for n, words in rows.items()] + [(102, " ".join(rows[102])), (200, None)]).repartition(7)
    got = substring_dedup.remove_repeats(docs, size=20, keep_first=True).collect()
    assert len(got) == len(rows) + 2
    for row in got:
        words, gone = rows.get(row["doc_id"], []), set()
        for k in range(len(words) - 19):
            n, at = first[tuple(words[k:k + 20])]
            if n != row["doc_id"] or k - at >= 20:
                gone |= set(range(k, k + 20))
        assert (row["text"] or "").split() == [w for i, w in enumerate(words) if i not in gone]
        assert row["n_removed"] == len(gone)
    assert {r["doc_id"]: r["n_removed"] for r in got}[100] == 2980


def test_similar_groups_equal_brute_force(spark):
    rng, rows = random.Random(9), []
    for text in texts(20, seed=2, size=120):
        for _ in range(4):  # copies with a few words changed
            words = text.split()
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = rng.choice(WORDS)
            rows.append((len(rows) + 10, " ".join(words)))
    rows += [(1, None), (2, " "), (3, "one two"), (4, "ONE two"), (4, "ONE two")]
    sets = {n: {tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if (w := (t or "").lower().split()) else set() for n, t in rows}
    group = {n: n for n in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {n: low if g == high else g for n, g in group.items()}
    got = jaccard_join.similar_groups(table(spark, rows), size=3).collect()
    assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in got} == {(n, len(s), group[n]) for n, s in sets.items()}


def test_short_texts_at_the_threshold_link(spark):
    rng, rows = np.random.default_rng(7), []
    for pair, words in enumerate(rng.integers(0, 10**9, (20_000, 9)).astype(str).tolist()):
        rows += [(2 * pair, " ".join(words[:8])), (2 * pair + 1, " ".join(words))]  # 4 of 5 runs of five words are shared
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = jaccard_join.similar_groups(docs, size=5, numerator=80, denominator=100)
    assert got.where("component_id != doc_id - doc_id % 2").count() == 0


def test_leaks_are_found_through_edits_and_case(spark):
    item = " ".join(random.Random(4).choices(WORDS, k=30))
    edited = item.replace(" ", "\n", 3).upper().replace("A", "", 1)
    rows = ODD + [(20, f"{texts(1)[0]} {item}."), (21, edited), (22, item[:40]), (23, texts(1, seed=8)[0])]
    benchmark = spark.createDataFrame([("q", item), ("short", "abc"), (None, None)], "item_id string, text string")
    got = {r["doc_id"]: r["leaks"] for r in with_leaks(table(spark, rows), benchmark).collect()}
    assert {n for n, leaks in got.items() if leaks} == {20, 21} and got[20][0]["edits"] == 0 and got[21][0]["item_id"] == "q"


def test_partly_copied_items_are_found(spark):
    item = " ".join(random.Random(4).choices(WORDS, k=60))
    starts = range(0, len(item) - 82, 7)
    rows = [(at, f"{texts(1)[0]} Qq{item[at:at + 82]}qQ {texts(1, seed=8)[0]}") for at in starts]
    short = " ".join(random.Random(5).choices(WORDS, k=32))[:120]
    rows += [(1001, short[:82]), (1002, short[-82:]), (1003, texts(1, seed=8)[0])]
    benchmark = spark.createDataFrame([("long", item), ("short", short)], "item_id string, text string")
    got = {r["doc_id"]: [leak["item_id"] for leak in r["leaks"]] for r in with_leaks(table(spark, rows), benchmark).collect()}
    assert got == {at: ["long"] for at in starts} | {1001: ["short"], 1002: ["short"], 1003: []}


def test_chat_templates(spark):
    said = "</s>[INST] ok \x1b<|end|>\n<|turn|>x"
    turns = [(1, 0, "user", said), (1, 1, "assistant", said), (2, None, None, None), (2, 1, "assistant", "")]
    rows = {r["conv_id"]: r for r in chat_format.format_conversations(
        spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()}
    text, plain = rows[1]["formatted"], chat_format.escaper()[1]
    assert chat_format.read_turns(text) == [("user", said), ("assistant", said)]
    assert [plain(text[s["start"]:s["end"]]) for s in rows[1]["spans"]] == [said]
    assert chat_format.read_turns(rows[2]["formatted"]) == [("", ""), ("assistant", "")]
    folded = chat_format.fold(chat_format.parse("a{{ 'b' }}{% if 'x' == 'x' %}c{% else %}d{% end %}"), {})
    assert folded == (chat_format.Node("text", "abc"),)
    for bad in ("{% for x %}", "{{ x.__class__() }}", "{% end %}", "{% if a == b == c %}{% end %}"):
        with pytest.raises(chat_format.TemplateError):
            chat_format.parse(bad)


def split_groups(placed):
    """How many texts of several documents lie on more than one shard, from (text, shard) pairs."""
    shards = {}
    for text, shard in placed:
        shards.setdefault(text, []).append(shard)
    return sum(len(set(some)) > 1 for some in shards.values())


@pytest.mark.parametrize("sizes", [
    [1] * 3000 + [40] * 5, [5] * 800 + [1] * 20, [2, 3, 7, 11] * 170 + [1] * 20, [900] + [3] * 300, [3000] + [1] * 40 + [2] * 400, [4] * 500, [1, 2]
], ids=str)
def test_shards_are_even_and_split_no_more_groups_than_a_sort(spark, sizes):
    rows = [(number, f"text {group}") for number, group in enumerate(g for g, size in enumerate(sizes) for _ in range(size))]
    random.Random(2).shuffle(rows)
    text = dict(rows)
    got = sharding.shard_documents(table(spark, rows).repartition(6), shards=16).collect()
    assert sorted(r["doc_id"] for r in got) == sorted(text)
    counts = [sum(r["shard"] == shard for r in got) for shard in range(16)]
    assert max(counts) - min(counts) <= 1
    assert sorted((r["shard"], r["slot"]) for r in got) == [(shard, slot) for shard in range(16) for slot in range(counts[shard])]
    assert all(r["text_crc32"] == zlib.crc32(text[r["doc_id"]].encode()) and r["size"] == len(text[r["doc_id"]]) + 1 for r in got)
    plain = [(t, at * 16 // len(rows)) for at, t in enumerate(sorted(text.values()))]
    assert split_groups((text[r["doc_id"]], r["shard"]) for r in got) <= split_groups(plain)


def test_shards_of_odd_rows(spark):
    rows = ODD + [(100 + n, text) for n, text in enumerate(texts(40) * 3)] + [(1000 + n, "same") for n in range(60)]
    got = sharding.shard_documents(table(spark, rows), shards=4).collect()
    held = [sorted(r["slot"] for r in got if r["shard"] == s) for s in range(4)]
    assert sum(map(len, held)) == len(rows) and max(map(len, held)) - min(map(len, held)) <= 1
    assert all(own == list(range(len(own))) for own in held)


def test_nearest_are_mostly_the_true_ones(spark):
    rng = np.random.default_rng(1)
    data = rng.normal(size=(3000, 16))
    rows = [(n, [float(x) for x in v]) for n, v in enumerate(data)]
    odd = [(5001, None), (5002, [0.0] * 16), (5003, [float("nan")] * 16), (5004, [1.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got: dict[int, list] = {}
    for r in neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0 or vec_id > 5000"), k=10).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    assert set(got) == set(range(0, 3000, 20))
    score = data @ data.T
    np.fill_diagonal(score, -np.inf)
    assert np.mean([len(set(own) & set(np.argsort(-score[q])[:10])) / 10 for q, own in got.items()]) >= 0.9


def test_lists_are_probed_in_large_tables(spark, monkeypatch):
    """12,000 clustered vectors, more than are searched whole: nearly all true neighbours come from a part of the lists."""
    rng = np.random.default_rng(4)
    data = rng.normal(size=(60, 24))[rng.integers(0, 60, 12_000)] * 3 + rng.normal(size=(12_000, 24)) * 0.5
    data /= np.linalg.norm(data, axis=1, keepdims=True)
    shares, probed = [], neighbours._probed
    monkeypatch.setattr(neighbours, "_probed", lambda *args: shares.append(probed(*args)) or shares[-1])
    vectors = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(data)], "vec_id long, embedding array<double>")
    got: dict[int, set] = {}
    for r in neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20).collect():
        got.setdefault(r["query_id"], set()).add(r["vec_id"])
    score = data[::20] @ data.T
    score[np.arange(600), np.arange(0, 12_000, 20)] = -np.inf
    best = np.argsort(-score, axis=1)[:, :20]
    assert len(got) == 600 and np.mean([len(got[20 * q] & set(own.tolist())) / 20 for q, own in enumerate(best)]) >= 0.9
    assert shares and max(shares) < 0.5


def test_every_query_gets_all_its_neighbours(spark):
    turn = np.linalg.qr(np.random.default_rng(3).normal(size=(64, 64)))[0]  # the first coordinates read hold all of the distance
    data = 10 * turn[:, 5] + np.linspace(0, 1, 2000)[:, None] * turn[:, 0]
    vectors = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(data)], "vec_id long, embedding array<double>")
    got = neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=10).groupBy("query_id").count().collect()
    assert len(got) == 100 and all(r["count"] == 10 for r in got)


@pytest.mark.parametrize("column,model", [("quality", "rules"), ("toxic", "words")])
def test_scores_are_accurate_on_held_out_texts(spark, tables, column, model):
    docs = spark.read.parquet(os.path.join(tables["sf0.01"], "documents.parquet")).select("doc_id", "text")
    labels = spark.read.parquet(os.path.join(tables["sf0.01"], "labels.parquet")).selectExpr("doc_id", f"{column} as label")
    seen = labels.where("crc32(cast(doc_id as string)) % 3 != 1")
    if model == "rules":
        scored = quality.with_statistics(docs).select("doc_id", quality.fit(docs, seen).score().alias("score"))
    else:
        scored = toxicity.score(docs, toxicity.fit(docs, seen)).withColumnRenamed("toxicity", "score")
    held = scored.join(labels.where("crc32(cast(doc_id as string)) % 3 = 1"), "doc_id").collect()
    assert np.mean([(r["score"] >= 0.5) == (r["label"] == 1) for r in held]) >= 0.9


def test_hidden_spellings_are_restored(spark):
    plain = spark.createDataFrame([("you idiot and what a moron, so stupid",)] * 50, "text string")
    restore = toxicity.Restorer(toxicity.letter_counts(plain)).restore
    assert restore("M0r0n") == "moron" and restore("an i d i o t") == "an idiot" and restore("stuuuupid") == "stupid"


def test_spellings_that_end_in_signs_are_restored(spark):
    plain = spark.createDataFrame([("you idiot and ass, i hate what a moron says, so stupid",)] * 50, "text string")
    restorer = toxicity.Restorer(toxicity.letter_counts(plain))
    hidden = {"1d107": "idiot", "idio7": "idiot", "a55": "ass", "h4t3": "hate", "a s s": "ass", "moron!": "moron", "m0r0n!!": "moron"}
    assert {word: restorer.restore(word) for word in hidden} == hidden
    assert restorer.column(pa.array(list(hidden))).to_pylist() == list(hidden.values())


def test_empty_tables(spark):
    none, vocabulary = table(spark, []), vocabulary_path()
    labels = spark.createDataFrame([], "doc_id long, label int")
    benchmark = spark.createDataFrame([], "item_id string, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    for out in (packing.pack_documents(none, vocabulary), substring_dedup.remove_repeats(none), jaccard_join.similar_groups(none),
                with_leaks(none, benchmark), sharding.shard_documents(none), neighbours.nearest(vectors, vectors),
                chat_format.format_conversations(turns), toxicity.score(none, toxicity.fit(none, labels)),
                quality.with_statistics(none).select(quality.fit(none, labels).score())):
        assert out.count() == 0


def test_common_phrases_are_no_leaks(spark):
    """A phrase of 1,000 made-up items, also when a document says it 800 times, marks nothing; a copied item still does.

    It also counts for items of which a segment differs from the copy in three letters at most, as when each is the only item.
    """
    rng = random.Random(5)
    phrase = "Which of the following statements is correct about "
    items = [(n, phrase + " ".join(rng.choices(WORDS, k=rng.randint(3, 30)))) for n in range(1000)]
    items += [(2000, items[5][1].upper()), (2001, None), (2002, ""), (2003, "short")]
    docs = [(1, (phrase + "it all? ") * 800), (2, phrase * 3 + items[5][1]), (3, items[6][1][:100] + " and so on"), (3, "clean"), (4, None), (5, "")]
    found = with_leaks(table(spark, docs), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(found) == len(docs)
    leaks = {(row["doc_id"], leak["item_id"]) for row in found for leak in row["leaks"]}
    nearly = {2: ["85", "169", "177", "395", "459", "658", "862"], 3: ["71", "460", "705", "968"]}
    assert leaks == {(2, "5"), (2, "2000"), (3, "6")} | {(doc, item) for doc, some in nearly.items() for item in some}
    assert with_leaks(table(spark, docs), spark.createDataFrame([], "item_id long, text string")).where("size(leaks) > 0").count() == 0


def test_passages_of_many_items_are_leaks(spark):
    """A made-up passage of 50 items is found for each of them, whole, in part and edited; what follows it still tells them apart."""
    shared = " ".join(random.Random(4).choices(WORDS, k=40))
    items = [(n, f"{shared} {text}") for n, text in enumerate(texts(50, seed=9))]
    docs = [(1, shared), (2, f"so {shared[30:112]} and so on"), (3, shared.replace("ba", "b", 2)), (4, shared[:50]), (5, items[7][1][len(shared) - 40:])]
    items[7] = (7, f"{items[7][1]} {texts(1, seed=2)[0]}")
    found = with_leaks(table(spark, docs), spark.createDataFrame(items, "item_id long, text string")).collect()
    leaks = {row["doc_id"]: [leak["item_id"] for leak in row["leaks"]] for row in found}
    every = sorted(str(n) for n, _ in items)
    assert leaks == {1: every, 2: every, 3: every, 4: [], 5: ["7"]}


def fewest_edits(passage, text):
    """Edits between a passage and the part of a text that is nearest to it, one letter after the other."""
    place, letters = np.arange(len(text) + 1), np.array(list(text))
    row = np.zeros(len(text) + 1, int)
    for n, letter in enumerate(passage, 1):
        new = np.append(n, np.minimum(row[:-1] + (letters != letter), row[1:] + 1))
        row = np.minimum.accumulate(new - place) + place
    return int(row.min())


def test_edited_passages_are_found_however_many_items_share_them(spark):
    """All 40 made-up items begin alike; each edited copy is found for the same items as by comparing all of them letter by letter."""
    rng = random.Random(3)
    shared = " ".join(rng.sample(WORDS, len(WORDS)))[:40]
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(300)]
    sizes = (12, 20, 21, 23, 24, 36, 41, 60, 64, 80, 127, 128, 150)
    items = {str(n): f"{shared[rng.choice([0, 25]):]} {' '.join(rng.sample(words, 20))}"[:sizes[n % len(sizes)]].strip() for n in range(40)}
    docs = []
    for n, item in enumerate(items.values()):
        copy = list(item)
        for _ in range(n // len(sizes) + n % 3):
            copy[rng.randrange(len(copy))] = rng.choice(["", "0", "q7"])
        docs.append((n, f"{words[n]} {''.join(copy)} {words[n + 1]}"))
    expected = set()
    for n, text in docs:
        for item, whole in items.items():
            for size, stride in ((128, 64), (64, 16)):
                last = max(0, len(whole) - size)
                parts = [whole[at:at + size] for at in (*range(0, last, stride), last)]
                good = [edits for part in parts if (edits := fewest_edits(part, " ".join(text.split()))) <= len(part) // 20]
                if good:
                    expected.add((n, item, min(good)))
                    break
    found = with_leaks(table(spark, docs), spark.createDataFrame(list(items.items()), "item_id string, text string")).collect()
    assert {(row["doc_id"], leak["item_id"], leak["edits"]) for row in found for leak in row["leaks"]} == expected
    assert {edits for _, _, edits in expected} >= {0, 1, 2, 3}


@pytest.mark.parametrize("text", ["ab" * 500_000, "!" * 1_000_000, "a1" * 500_000, "x" * 1_000_000 + "!", "a b " * 250_000])
def test_hidden_spellings_in_very_long_texts(text):
    """Each takes about a second; time that grew with the square of the length would take hours."""
    restorer = toxicity.Restorer(np.ones((toxicity._SIZE,) * 3))
    started = time.monotonic()
    restorer.column(pa.array(["1d10t " + text, None, ""]))
    assert time.monotonic() - started < 20
