from collections import Counter

import numpy as np
import pytest
from cases import SCHEMA, corpus, prose
from xxhash import xxh64_intdigest

from wardflow.llm import simhash, substrings
from wardflow.llm.components import connected_components


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [b" ".join(words)] * bool(words)
    hashes = [xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(pairs, nodes):
    parent = {n: n for n in nodes}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in pairs:
        a, b = sorted((top(a), top(b)))
        parent[b] = a
    return {n: top(n) for n in nodes}


def test_components_match_union_find(spark):
    rng = np.random.default_rng(3)
    links = [(int(a), int(b)) for a, b in rng.integers(0, 300, (220, 2))] + [(i, i + 1) for i in range(400, 460)]
    links += [(1000, i) for i in range(1001, 1100)] + [links[0], (7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    linked = [link for link in links if link[0] != link[1]]
    want = plain_groups(linked, {n for link in linked for n in link})
    assert got == want
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("radius", [0, 1, 2, 5])
def test_bit_sliced_distances_match_popcount(radius):
    rng = np.random.default_rng(radius)
    values = rng.integers(0, 2**63, 150, np.uint64)
    values[50:] = values[:100] ^ (np.uint64(1) << rng.integers(0, 64, 100).astype(np.uint64)) ^ np.uint64(radius)
    values = np.unique(values)
    a, b = simhash.tile_links(values, radius)
    near = [(int(x), int(y)) for x in values for y in values if x < y and int(x ^ y).bit_count() <= radius]
    linked = zip(a.view(np.uint64).tolist(), b.view(np.uint64).tolist(), strict=True)
    nodes = values.tolist()
    assert plain_groups(linked, nodes) == plain_groups(near, nodes)


def test_near_duplicate_groups_match_brute_force(spark):
    rows = corpus()
    got = simhash.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    prints = {(r[0], r[1]): plain_fingerprint(r[1]) for r in rows}
    pairs = [(a, b) for a in prints.values() for b in prints.values() if (a ^ b).bit_count() <= 2]
    groups = plain_groups(pairs, set(prints.values()))
    least = {}
    for (doc_id, _), value in prints.items():
        if doc_id is not None:
            least[groups[value]] = min(doc_id, least.get(groups[value], doc_id))
    want = Counter((r[0], prints[r[0], r[1]], least.get(groups[prints[r[0], r[1]]])) for r in rows)
    assert Counter((r.doc_id, r.fingerprint & (1 << 64) - 1, r.component_id) for r in got) == want


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame(corpus(), SCHEMA)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids))
    assert {0, 1, 3} <= set(ids) and not {12, 14} & set(ids)
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def plain_repeats(rows, size=20):
    seen, result = set(), {}
    for doc_id, text in sorted({(r[0], r[1]) for r in rows if r[0] is not None}, key=lambda r: r[0]):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - size + 1):
            passage = tuple(words[i:i + size])
            if passage in seen:
                gone[i:i + size] = [True] * size
            seen.add(passage)
        result[doc_id] = (b" ".join(w for w, g in zip(words, gone, strict=True) if not g).decode(), len(words), sum(gone))
    return result


@pytest.mark.parametrize("hot_runs", [substrings.HOT_RUNS, 1])
def test_repeated_passages_match_brute_force(spark, monkeypatch, hot_runs):
    monkeypatch.setattr(substrings, "HOT_RUNS", hot_runs)
    rows = corpus()
    got = substrings.remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    want = plain_repeats(rows)
    assert len(got) == len(rows)
    for row in got:
        if row.doc_id is None:
            assert row.n_removed == 0
        else:
            assert (row.text, row.n_words, row.n_removed) == want[row.doc_id]
    assert sum(r.n_removed for r in got) > 100


def test_index_counts_every_passage():
    words = np.array([ord(c) - 96 for c in "abracadabraabracadabracadabra"] + [0])
    index, text = substrings.FMIndex(words, 4), words.tolist()
    for size in range(1, 5):
        for start in range(len(text) - size):
            passage = text[start:start + size]
            low, high = np.array([0]), np.array([len(text)])
            for word in reversed(passage):
                low, high = index.extend(np.array([word]), low, high)
            assert high[0] - low[0] == sum(text[i:i + size] == passage for i in range(len(text)))


def test_empty_corpus_has_no_repeats(spark):
    assert substrings.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
    assert prose(1, 3) == prose(1, 3)
