"""Near-duplicates, repeated passages and benchmark leaks against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import loanlens.llm.near_duplicates as near_duplicates_module
from loanlens.llm.decontamination import contaminated, without_benchmark
from loanlens.llm.near_duplicates import near_duplicates, one_of_each_group, postings, signatures
from loanlens.llm.repeated_passages import repeated_passages
from tests.llm.rows import ODD, documents, sentence


def varied(text: str, every: int) -> str:
    return " ".join("changed" if i % every == every - 1 else w for i, w in enumerate(text.split()))


def shingles(text: str | None, n: int) -> frozenset:
    words = (text or "").lower().encode().split()
    return frozenset(tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))) if words else frozenset()


def test_groups_equal_those_of_all_pairs(spark):
    base = [sentence(i, 120) for i in range(6)]
    texts = [*ODD, *base, base[0], base[0].upper(), *(varied(b, k) for b in base for k in (15, 25, 40, 60)), "one", "a b c d e", "a b c d e f"]
    sets = [shingles(t, 2) for t in texts]
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    got = {r["doc_id"]: r for r in near_duplicates(documents(spark, texts), words=2).collect()}
    assert {i: r["component_id"] for i, r in got.items()} == dict(enumerate(label))
    assert {i: r["n_shingles"] for i, r in got.items()} == {i: len(s) for i, s in enumerate(sets)}
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got.values())


def test_documents_that_only_share_a_phrase_are_hardly_posted(spark):
    phrase = sentence(700, 12)
    texts = [f"{phrase} {sentence(701 + i, 90)}" for i in range(40)]
    copies = [sentence(800, 90), sentence(800, 90) + " more"]
    posted = [r["id"] for r in postings(signatures(documents(spark, texts + copies), 2, 27)).collect()]
    assert sum(i < len(texts) for i in posted) < len(texts) and {40, 41} <= set(posted)


def test_pairs_to_confirm_grow_with_a_group_and_not_with_its_square(spark, monkeypatch):
    words, pairs = sentence(900, 150).split(), []
    # Not all of these texts are similar enough to each other.
    chosen = [random.Random(i).sample(range(150), 3 + i % 3) for i in range(400)]
    texts = [" ".join(f"new{i}" if k in places else w for k, w in enumerate(words)) for i, places in enumerate(chosen)]
    write = near_duplicates_module.stored

    def counted(df, name):
        table = write(df, name)
        pairs.extend([table.count()] if name == "pairs" else [])
        return table

    monkeypatch.setattr(near_duplicates_module, "stored", counted)
    groups = {r["component_id"] for r in near_duplicates(documents(spark, texts), words=2).collect()}
    assert len(groups) == 1 and sum(pairs) < 3 * len(texts)


def test_one_of_each_group_keeps_the_columns(spark):
    table = documents(spark, [sentence(1, 50), sentence(1, 50), sentence(2, 50), None])
    kept = one_of_each_group(table)
    assert kept.columns == table.columns and sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 3]
    assert one_of_each_group(table.limit(0)).count() == 0


def test_repeated_passages_equal_counted_windows(spark):
    shared = sentence(50, 60)
    texts = [*ODD, *(f"{sentence(i, 30)} {shared} {sentence(i + 9, 20)}" for i in range(3)), sentence(7, 34), sentence(7, 34), sentence(8, 35), sentence(8, 35)]
    texts.append(f"{sentence(60, 40)}\n{sentence(60, 40)}")
    words = [(t or "").encode().split() for t in texts]
    count = Counter(tuple(w[k : k + 35]) for w in words for k in range(len(w) - 34))
    want = {}
    for i, w in enumerate(words):
        drop = {j for k in range(len(w) - 34) if count[tuple(w[k : k + 35])] > 1 for j in range(k, k + 35)}
        if drop:
            want[i] = b" ".join(x for j, x in enumerate(w) if j not in drop).decode()
    scan, shortened = repeated_passages(documents(spark, texts))
    got = scan.join(shortened, "key", "left").collect()
    assert {r["doc_id"]: r["left"] for r in got if r["n_removed"]} == want
    assert all(r["whole"] == hashlib.sha256(b" ".join(words[r["doc_id"]])).hexdigest() for r in got)


def test_leaks_are_found_and_clean_documents_stay(spark):
    items = [sentence(i, n) for i, n in enumerate((14, 36, 80, 200))]
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "too short")], "item_id long, text string")
    texts = [*ODD, *(f"{sentence(90 + i, 40)}, {t.upper()}! {sentence(80 + i, 9)}" for i, t in enumerate(items)), items[1], items[1][: len(items[1]) // 2], sentence(99, 300)]
    table = documents(spark, texts)
    found = {(r["doc_id"], r["item_id"]): r["similarity"] for r in contaminated(table, benchmark).collect()}
    first = len(ODD)
    assert found == {**{(first + i, i): 1.0 for i in range(4)}, (first + 4, 1): 1.0}
    kept = without_benchmark(table, benchmark)
    assert sorted(r["doc_id"] for r in kept.collect()) == [*range(first), first + 5, first + 6]


def test_long_items_are_found_with_a_word_put_in(spark):
    items = [sentence(200 + i, n) for i, n in enumerate((127, 128, 200, 200, 200, 200, 300, 300))]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    halves = [(words[: len(words) // 2], words[len(words) // 2 :]) for words in map(str.split, items)]
    texts = [" ".join([*a, "added", *b, sentence(300 + i, 20)]) for i, (a, b) in enumerate(halves)]
    found = contaminated(documents(spark, texts), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(i, i) for i in range(len(items))]


def test_leaks_equal_those_of_all_windows(spark):
    items = [sentence(400 + i, 30 + 15 * (i % 3)) for i in range(12)] + ["so it goes on and on " * 6]
    texts = [*ODD, *(f"{sentence(500 + i, 12)} {varied(t, every)} {sentence(600 + i, 7)}" for i, t in enumerate(items) for every in (12, 31, 70))]
    benchmark = spark.createDataFrame([*enumerate(items), (None, items[0])], "item_id long, text string")

    def counted(words):
        return Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))

    want = set()
    for doc, text in enumerate(texts):
        words = (text or "").split()
        for item, known in enumerate(map(str.split, items)):
            a = counted(known)
            for start in range(len(words) - len(known) + 1):
                b = counted(words[start : start + len(known)])
                if (a & b).total() >= 0.8 * (a | b).total():
                    want |= {(doc, item), (doc, None)} if item == 0 else {(doc, item)}
    found = {(r["doc_id"], r["item_id"]) for r in contaminated(documents(spark, texts), benchmark).collect()}
    assert found == want and len(want) > 12
