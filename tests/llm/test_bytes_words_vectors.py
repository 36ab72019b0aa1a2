"""Repeated bytes, spelling variants and hard negatives against brute-force versions on small made-up rows."""

import random
from collections import Counter, defaultdict

import pytest
from cases import SCHEMA, corpus

from wardflow.llm import byte_repeats, hard_negatives, spelling


def cut_repeats(text: str | None, counts: Counter, size: int) -> tuple:
    data = (text or "").encode()
    gone = [False] * (len(data) + 1)
    for at in range(len(data) - size + 1):
        if counts[data[at:at + size]] > 1:
            gone[at:at + size] = [True] * size
    kept = bytes(byte for byte, cut in zip(data, gone) if not cut)
    return kept, len(data), sum(gone), sum(a and not b for a, b in zip(gone, gone[1:]))


@pytest.mark.parametrize("shard", [1_000_000, 2000])
def test_repeated_bytes(spark, monkeypatch, shard):
    # With small shards crowded anchors are dealt out again by other hashes.
    monkeypatch.setattr(byte_repeats, "SHARD_BYTES", shard)
    rows = corpus() + [(300 + i, t, *[None] * 6) for i, t in enumerate(["a" * 3000, "ab" * 700 + "x", "x\0y" * 100])]
    counts = Counter()
    for row in rows:
        data = (row[1] or "").encode()
        counts.update(data[at:at + 100] for at in range(len(data) - 99))
    got = byte_repeats.remove_repeated_bytes(spark.createDataFrame(rows, SCHEMA), 100).collect()
    assert Counter((r.doc_id, bytes(r.kept), *r[2:]) for r in got) == Counter(
        (row[0], *cut_repeats(row[1], counts, 100)) for row in rows)


def test_repeated_bytes_of_an_empty_table(spark):
    assert byte_repeats.remove_repeated_bytes(spark.createDataFrame([], SCHEMA)).collect() == []


def one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[at + (len(a) >= len(b)):] == b[at + (len(b) >= len(a)):]


def variants(counts: dict[str, int]) -> set[tuple]:
    near = defaultdict(list)
    for a in counts:
        near[a] = [b for b in counts if one_edit(a, b)]
    best = {a: min(b, key=lambda w: (-counts[w], w)) for a, b in near.items() if b}
    form = {a: b for a, b in best.items() if counts[b] >= 5 * counts[a]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {(a, n, len(near[a]), form.get(a), counts.get(form.get(a)), root(a)) for a, n in counts.items()}


def test_spelling_variants(spark):
    draw = random.Random(5)
    words = {"".join(draw.choice("abé") for _ in range(draw.randint(5, 9))): draw.choice([4, 5, 6, 40, 300, 2000])
             for _ in range(400)} | {"a" * n: 5 ** (n - 5) for n in range(6, 12)} | {"x" * 3000: 9, "x" * 2999: 50}
    rows = [(w, n, "other") for w, n in words.items()] + [(None, 9, "other"), ("repeated", 3, ""), ("repeated", 3, "")]
    got = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n long, root string"))
    assert got.columns == ["word", "n", "n_near", "form", "form_n", "root"]
    kept = {w: n for w, n in (words | {"repeated": 6}).items() if len(w) >= 6 and n >= 5}
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(kept) and set(found) == variants(kept)


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Été, ÉTÉ été! AB-ab 3x", 7), (2, None, 7), (3, "", 7)],
                                 "doc_id int, text string, n int")
    assert {tuple(r) for r in spelling.words_of(docs).collect()} == {
        (1, "Été", 1), (1, "ÉtÉ", 1), (1, "été", 1), (1, "ab", 2), (1, "x", 1)}
    assert spelling.spelling_variants(spelling.words_of(docs)).collect() == []


def score(a: list[float], b: list[float]) -> int:
    return sum(int(256 * x // 1) * int(256 * y // 1) for x, y in zip(a, b))


@pytest.mark.parametrize("shard", [16_384, 60])
def test_hard_negatives(spark, monkeypatch, shard):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", shard)
    monkeypatch.setattr(hard_negatives, "BLOCK", 16)
    draw = random.Random(7)
    centres = [[draw.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = {i: (i % 4, [x + draw.gauss(0, 0.4) for x in draw.choice(centres)]) for i in range(300)}
    rows |= {i: (i % 4, [0.5] * 6) for i in range(300, 400)} | {400: (1, [0.25, 0.5]), 450: (2, [])}
    odd = [(501, None, [1.0] * 6), (502, 1, None), (503, 1, [1.0, None]), (504, 1, [float("nan")] * 6),
           (505, 1, [float("inf")] * 6), (None, 1, [1.0] * 6), (3, *rows[3])]
    data = [(i, label, v, "other") for i, (label, v) in rows.items()] + [(*r, "other") for r in odd]
    got = hard_negatives.hard_negatives(spark.createDataFrame(
        data, "vec_id long, label int, embedding array<double>, rank string"), every=25)

    want = set()
    for anchor in range(0, 475, 25):
        if anchor not in rows:
            continue
        label, vector = rows[anchor]
        ranked = sorted((-score(vector, v), i) for i, (_, v) in rows.items() if i != anchor)
        for high, positive in [r for r in ranked if rows[r[1]][0] == label][:5]:
            inside = [r for r in ranked if rows[r[1]][0] != label and -50 * high <= -100 * r[0] <= -95 * high][:3]
            want |= {(anchor, positive, rank, i, -high, -low) for rank, (low, i) in enumerate(inside, 1)}
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(want) > 50 and set(found) == want


def test_hard_negatives_of_an_empty_table(spark):
    assert hard_negatives.hard_negatives(
        spark.createDataFrame([], "vec_id long, label int, embedding array<float>")).collect() == []
