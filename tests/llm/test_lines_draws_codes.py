"""Shared lines, the importance draw and vector codes against plain loops."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from loanlens.llm.importance_sampling import BLOCK, drawn_documents, features, importance_draw
from loanlens.llm.line_duplicates import line_bitmaps, without_shared_lines
from loanlens.llm.vector_codes import nearest, vector_codes
from tests.llm.rows import ODD, documents, sentence


def lines_left(texts: list[str | None], least: int = 10) -> list[tuple[str, int]]:
    """What is left of every text, and the number of its lines that go."""
    first, left = {}, []
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        keys = [line.strip(" \t\n\v\f\r").encode().lower().decode() for line in lines]
        stays = [len(k) < least or first.setdefault(k, i) == i for k in keys]
        left.append(("\n".join(x for x, stay in zip(lines, stays) if stay), stays.count(False)))
    return left


@pytest.fixture(scope="module")
def pages():
    rng = random.Random(4)
    menu = [sentence(i, 4) for i in range(12)] + ["short", "ñandú ñandú", "ñandú ñan", ""]
    own = ["\n".join([*(rng.choice(menu) for _ in range(6)), sentence(100 + i, 9), "  Terms of USE apply here \r"]) for i in range(60)]
    return [*ODD, *own, own[3], own[3].upper(), "\n" * 20, "terms of use apply here\n\n", *["terms of use apply here"] * 300]


def test_shared_lines_go_from_all_but_the_first_document(spark, pages):
    table = documents(spark, pages)
    kept = without_shared_lines(table)
    assert kept.columns == table.columns
    want = lines_left(pages)
    assert {r["doc_id"]: r["text"] for r in kept.collect()} == {i: None if t is None else want[i][0] for i, t in enumerate(pages)}
    scan, bitmaps = line_bitmaps(table)
    rows = scan.join(bitmaps, ["doc_id", "version"], "left").collect()
    assert {r["doc_id"]: r["n_lines"] for r in rows} == {i: (t or "").count("\n") + 1 for i, t in enumerate(pages)}
    assert all(r["whole"] == hashlib.sha256((pages[r["doc_id"]] or "").encode()).hexdigest() for r in rows)
    assert {r["doc_id"]: r["n_dropped"] or 0 for r in rows} == {i: n for i, (_, n) in enumerate(want)}


def test_lines_of_repeated_rows_and_rows_without_an_id(spark):
    table = spark.createDataFrame([(5, "a line to share"), (5, "a line to share"), (None, "a line to share\nx"), (7, "A line to share "), (None, None)], "doc_id long, text string")
    got = sorted(without_shared_lines(table).collect(), key=str)
    assert got == sorted([(5, "a line to share"), (5, "a line to share"), (None, "x"), (7, ""), (None, None)], key=str)
    assert without_shared_lines(table.limit(0)).count() == 0


def draw(texts: list[str | None], target: list[str | None]) -> dict[int, tuple]:
    def runs(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), [crc32(f.encode()) % 10_000 for f in (*words, *map(" ".join, zip(words, words[1:])))]

    own, wanted = [runs(t) for t in texts], [runs(t) for t in target]
    s, t = Counter(b for _, f in own for b in f), Counter(b for _, f in wanted for b in f)
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    rows = []
    for i, (n, f) in enumerate(own):
        weight = sum(map(gain, f)) // len(f) if f else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, n, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    order = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    ranks = {r[0]: k for k, r in enumerate(order[: len(order) // 4], 1)}
    return {r[0]: (*r[1:], ranks.get(r[0])) for r in rows}


def test_draw_equals_a_sorted_list(spark):
    texts = [*ODD, *(sentence(i % 150, 15 + i % 40) for i in range(400)), "Ünï-côde " * 30]
    target = [None, "", *(sentence(i, 30) for i in range(5))]
    table, wanted = documents(spark, texts), documents(spark, target)
    got = importance_draw(table.repartition(7), wanted)
    assert {r["doc_id"]: tuple(r)[1:] for r in got.collect()} == draw(texts, target)
    kept = drawn_documents(table, wanted)
    assert kept.columns == table.columns and kept.count() == sum(len((t or "").split()) >= 20 for t in texts) // 4
    assert importance_draw(table.limit(0), wanted.limit(0)).count() == 0


def test_features_do_not_depend_on_blocks():
    text = b"ab, CD-e " * (BLOCK // 4)
    found = list(features(text, 10_000))
    assert len(found) > 1 and sum(n for n, _ in found) == 3 * (BLOCK // 4)
    words = text.lower().replace(b",", b"").replace(b"-", b" ").split()
    want = Counter(crc32(w) % 10_000 for w in (*words, *map(b" ".join, zip(words, words[1:]))))
    assert Counter(np.concatenate([f for _, f in found]).tolist()) == want


def test_search_finds_the_nearest_entry_and_the_first_of_equals():
    rng = np.random.default_rng(3)
    for spread in (2, 40):
        entries, parts = rng.integers(-spread, spread, (64, 4)), rng.integers(-spread, spread, (3000, 4))
        every = ((parts[:, None] - entries[None]) ** 2).sum(2)
        found, distance = nearest(parts, entries)
        assert (found == every.argmin(1)).all() and (distance == every.min(1)).all()


def test_codes_equal_those_of_plain_loops(spark):
    rng = np.random.default_rng(8)
    vectors = [(int(i), [float(x) for x in rng.normal(0, 0.2, 32)], int(i % 3) or None) for i in rng.permutation(300)]
    odd = [(-4, None, 1), (-3, [float("nan")] * 32, 1), (-2, [None] * 32, 1), (-1, [float("inf")] * 32, 2), (400, [0.5] * 16, 1), (401, [], 1), (402, [0.5] * 7, 1)]
    table = spark.createDataFrame([*vectors, *odd], "vec_id long, embedding array<float>, label int")
    whole = {i: np.floor(256 * np.array(v, dtype=np.float32).astype(float)).astype(int).reshape(16, 2) for i, v, _ in vectors}
    books = np.stack([whole[i] for i in range(64)], axis=1)
    for turn in range(3):
        every = {i: ((v[:, None] - books) ** 2).sum(2) for i, v in whole.items()}
        codes = {i: e.argmin(1) for i, e in every.items()}
        if turn < 2:
            books = np.array([[sum(own) // len(own) if (own := [whole[i][p] for i in whole if codes[i][p] == e]) else books[p, e] for e in range(64)] for p in range(16)])
    errors = {i: int(e.min(1).sum()) for i, e in every.items()}
    by_label = Counter()
    for i, _, label in vectors:
        by_label[label] += errors[i]
    found, fitted = vector_codes(table.repartition(5))
    assert (fitted == books).all()
    assert {r["vec_id"]: (r["code"], r["error"], r["label_error"]) for r in found.collect()} == {i: (codes[i].tolist(), errors[i], by_label[label]) for i, _, label in vectors}
    assert vector_codes(table.limit(0))[0].count() == 0
