"""Substring deduplication: words in a passage that also starts earlier in the corpus are removed.

Each shard of the corpus gets a compressed FM-index: a wavelet matrix over the
Burrows-Wheeler transform of its words.  Documents stream through it backwards;
each step narrows or shifts the interval of the passage that starts at the
current word, and a passage is reported when its interval holds an earlier
start.

Shards are made by content, so a document meets only the shards that can hold
its passages.  Every passage of ``size`` words has an anchor: the smallest hash
of the short word groups inside it.  Equal passages have equal anchors, so
passages whose anchor occurs once in the corpus are unique and go nowhere; runs
of the others are dealt out by their anchor.  Equal runs collapse before a shard
is built, and anchors with very many different runs are split into single
passages and dealt by those instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wardflow.llm.common import saved

GROUP = 6  # words in the groups that anchors are chosen from
SHARD_WORDS = 1_000_000
HOT_RUNS = 50_000  # different runs of one anchor, from which its passages are dealt out one by one
SPANS = "doc_id long, start long, passages long"
MIX = np.uint64(0x9E3779B97F4A7C15)


class FMIndex:
    """Backward search over a sequence of word numbers for passages of up to ``size`` words.

    Suffixes are sorted by their first ``size`` words, which is all that searches
    of that length need.
    """

    def __init__(self, words: np.ndarray, size: int) -> None:
        n = len(words)
        rank, width = np.unique(words, return_inverse=True)[1].astype(np.int64), 1
        padded = lambda shift: np.append(rank[shift:], np.full(min(shift, n), -1))
        while 2 * width < size:
            rank = np.unique(rank * (n + 1) + padded(width) + 1, return_inverse=True)[1]
            width *= 2
        key = rank * (n + 1) + padded(size - width) + 1
        order = np.argsort(key, kind="stable")
        shorter = rank[order] * (n + 1) + padded(size - 1 - width)[order] + 1
        #: Bounds of the rows that share ``size`` words, and of those that share one word less.
        self.same, self.shorter = self._bounds(key[order]), self._bounds(shorter)
        #: The earliest position among the rows that share ``size`` words, for each such group.
        self.earliest = np.minimum.reduceat(order, self.same[0])
        last = words[order - 1]  # of the first word, the last one precedes it
        self.first_row = np.append(0, np.cumsum(np.bincount(words)))
        self.levels = []
        for bit in range(int(words.max()).bit_length() - 1, -1, -1):
            ones = (last >> bit & 1).astype(np.uint8)
            packed = np.zeros(-(-(n + 1) // 64) * 8, np.uint8)
            packed[:-(-n // 8)] = np.packbits(ones, bitorder="little")
            packed = packed.view("<u8")
            before = np.append(0, np.cumsum(np.bitwise_count(packed), dtype=np.int32))[:-1].astype(np.int32)
            self.levels.append((bit, packed, before, n - int(ones.sum())))
            last = np.concatenate([last[ones == 0], last[ones == 1]])

    @staticmethod
    def _bounds(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts of the runs of equal keys, with the length at the end, and each row's run."""
        fresh = np.append(True, keys[1:] != keys[:-1])
        return np.flatnonzero(fresh), np.cumsum(fresh) - 1

    def extend(self, word: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of word + passage, from the rows [low, high) of each passage."""
        at, start = np.concatenate([low, high]), np.zeros(len(word), np.int64)
        both = np.concatenate([word, word])
        base = start
        for bit, packed, before, zeros in self.levels:
            one = (both >> bit & 1).astype(bool)
            rank = self._ones(packed, before, at)
            base_rank = self._ones(packed, before, base)
            half = one[:len(word)]
            at = np.where(one, zeros + rank, at - rank)
            base = np.where(half, zeros + base_rank, base - base_rank)
        counts = at.reshape(2, -1) - base
        return self.first_row[word] + counts[0], self.first_row[word] + counts[1]

    @staticmethod
    def _ones(packed: np.ndarray, before: np.ndarray, at: np.ndarray) -> np.ndarray:
        cell = at >> 6
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return before[cell] + np.bitwise_count(packed[cell] & mask)

    def drop_last(self, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows that share all but the last word of the full-length passage at a row."""
        starts, run = self.shorter
        ends = np.append(starts[1:], len(run))
        return starts[run[row]], ends[run[row]]


def repeated_starts(runs: list[np.ndarray], size: int) -> Iterator[tuple[int, np.ndarray]]:
    """(run, offsets at which a passage starts that also starts earlier), for runs of word numbers in corpus order."""
    lengths = np.array([len(r) for r in runs])
    begin = np.cumsum(lengths + 1) - lengths - 1
    words = np.zeros(int((lengths + 1).sum()), np.int64)  # zero ends a run
    for run, at in zip(runs, begin, strict=True):
        words[at:at + len(run)] = run
    index = FMIndex(words, size)
    order = np.argsort(-lengths, kind="stable")  # the runs that are still going are a prefix
    at = (begin + lengths)[order]
    low, high = np.zeros(len(runs), np.int64), np.full(len(runs), len(words))
    found = np.zeros(len(words), bool)
    for step in range(1, int(lengths.max(initial=0)) + 1):
        going = int(np.searchsorted(-lengths[order], -step, side="right"))
        at, low, high = at[:going] - 1, low[:going], high[:going]
        if step > size:
            low, high = index.drop_last(low)
        low, high = index.extend(words[at], low, high)
        if step >= size:
            found[at] = index.earliest[index.same[1][low]] < at
    for run, (start, length) in enumerate(zip(begin, lengths, strict=True)):
        offsets = np.flatnonzero(found[start:start + length])
        if len(offsets):
            yield run, offsets


def anchors(words: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of each passage, and the hashes of all word groups."""
    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    n = len(words) - GROUP + 1
    groups = np.zeros(n, np.uint64)
    for i in range(GROUP):
        groups = groups * MIX + hashes[i:i + n]
    groups = (groups ^ groups >> np.uint64(29)) * MIX
    groups ^= groups >> np.uint64(32)
    least, width, span = groups, 1, size - GROUP + 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < span:
        least = np.minimum(least[:width - span], least[span - width:])
    return least.view(np.int64), groups.view(np.int64)


def _find_anchors(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, anchor, again): the distinct anchors of each document, and whether its group occurs again in it."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                ids, found, again = [], [np.zeros(0, np.int64)], [np.zeros(0, bool)]
                part = batch.slice(at, 500)
                for row, text in enumerate(part.column(1)):
                    words = (text.as_py() or "").encode().split()
                    if len(words) >= size:
                        least, groups = anchors(words, size)
                        least, groups = np.unique(least), np.sort(groups)
                        found.append(least)
                        again.append(np.searchsorted(groups, least, "right") - np.searchsorted(groups, least) > 1)
                        ids.append(np.full(len(least), row))
                rows = np.concatenate([np.zeros(0, np.int64), *ids])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows)), pa.array(np.concatenate(found)),
                     pa.array(np.concatenate(again))], ["doc_id", "anchor", "again"])

    return docs.mapInArrow(find, "doc_id long, anchor long, again boolean")


def _cut_runs(docs: DataFrame, size: int) -> DataFrame:
    """Runs of passages that share a repeated anchor: (anchor, doc_id, start, words)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows: list[tuple[int, int, int, str]] = []
                for doc_id, text, repeated in zip(*(c.to_pylist() for c in batch.slice(at, 500).columns), strict=True):
                    words = text.encode().split()
                    least, _ = anchors(words, size)
                    edges = np.append(0, np.flatnonzero(least[1:] != least[:-1]) + 1)
                    ends = np.append(edges[1:], len(least))
                    kept = np.isin(least[edges], repeated)
                    rows += [(int(least[i]), doc_id, i, b" ".join(words[i:j + size - 1]).decode())
                             for i, j in zip(edges[kept].tolist(), ends[kept].tolist(), strict=True)]
                anchor, ids, start, text = zip(*rows, strict=True) if rows else [()] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor, pa.int64()), pa.array(ids, pa.int64()), pa.array(start, pa.int64()),
                     pa.array(text, pa.string())], ["anchor", "doc_id", "start", "words"])

    return docs.mapInArrow(cut, "anchor long, doc_id long, start long, words string")


def _search_shards(runs: DataFrame, shards: int, size: int) -> DataFrame:
    """(doc_id, start, passages) of those that also start earlier, within the runs of each shard."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[str, int] = {}
        held, places = [], []
        last = None
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if row != last:  # a repeated row is not an earlier passage
                    words = row[2].split(" ")
                    held.append(np.fromiter((numbers.setdefault(w, len(numbers) + 1) for w in words), np.int32,
                                            len(words)))
                    places.append(row[:2])
                last = row
        rows = []
        for run, offsets in repeated_starts(held, size) if held else ():
            doc_id, start = places[run]
            breaks = np.flatnonzero(np.diff(offsets) > 1) + 1
            rows += [(doc_id, start + int(part[0]), len(part)) for part in np.split(offsets, breaks)]
        ids, starts, passages = zip(*rows, strict=True) if rows else [()] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (ids, starts, passages)],
                                         ["doc_id", "start", "passages"])

    return (runs.repartition(shards, "anchor").sortWithinPartitions("doc_id", "start", "words")
            .select("doc_id", "start", "words").mapInArrow(search, SPANS))


def _compare_passages(runs: DataFrame, size: int) -> DataFrame:
    """As ``_search_shards``, one passage at a time, for anchors with too many different runs for a shard."""
    words = runs.select("doc_id", "start", F.split("words", " ").alias("words"))
    each = words.select("doc_id", "start", "words", F.explode(
        F.sequence(F.lit(0), F.size("words") - size)).alias("at"))
    each = each.select("doc_id", (F.col("start") + F.col("at")).alias("start"),
                       F.array_join(F.slice("words", F.col("at") + 1, size), " ").alias("passage")).select(
        "doc_id", "start", *_text_hash("passage"))
    place = F.struct("doc_id", "start")
    first = each.groupBy("h1", "h2").agg(F.min(place).alias("first"))
    return each.join(first, ["h1", "h2"]).where(place > F.col("first")).select(
        "doc_id", "start", F.lit(1).cast("long").alias("passages"))


def _text_hash(column: str) -> list:
    """128 bits of a text, for grouping equal ones."""
    return [F.xxhash64(column).alias("h1"), F.xxhash64(column, F.lit(1)).alias("h2")]


def repeated_passages(docs: DataFrame, size: int = 20) -> DataFrame:
    """(doc_id, start, passages): runs of passages of ``size`` words that also start earlier in the corpus.

    Earlier means a smaller doc_id, or an earlier word of the same document.
    A text that equals an earlier document's is one row with a start of 0 and a
    NULL count: all its passages repeat.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where(
        "doc_id IS NOT NULL AND text IS NOT NULL")
    hashed = docs.select("doc_id", *_text_hash("text"))
    first = hashed.groupBy("h1", "h2").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = saved(hashed.join(first, ["h1", "h2"]).where("doc_id > first").select("doc_id").distinct(), "copies")
    known = saved(_find_anchors(docs, size), "anchors").join(copies, "doc_id", "left_anti")
    repeated = (known.groupBy("anchor").agg(F.count("*").alias("n"), F.max("again").alias("again"))
                .where("n > 1 OR again").select("anchor"))
    wanted = known.join(repeated, "anchor").groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))
    runs = saved(_cut_runs(docs.join(wanted, "doc_id"), size).select("*", *_text_hash("words")), "runs")

    # Of equal runs only the first goes to a shard; every passage of the others repeats it.
    place = F.struct("doc_id", "start")
    firsts = runs.groupBy("h1", "h2").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    placed = runs.join(firsts.drop("n"), ["h1", "h2"], "left")
    n_words = F.size(F.split("words", " "))
    again = placed.where(place > F.col("first")).select(
        "doc_id", "start", (n_words - size + 1).cast("long").alias("passages"))
    single = saved(placed.where(F.col("first").isNull() | (place == F.col("first")))
                   .select("anchor", "doc_id", "start", "words"), "single-runs")
    hot = single.groupBy("anchor").count().where(F.col("count") > HOT_RUNS).select("anchor")
    total = single.agg(F.sum(n_words)).first()[0] or 0
    found = _search_shards(single.join(hot, "anchor", "left_anti"), -(-total // SHARD_WORDS) or 1, size)
    whole = copies.select("doc_id", F.lit(0).cast("long").alias("start"), F.lit(None).cast("long").alias("passages"))
    return saved(again.unionByName(found).unionByName(_compare_passages(single.join(hot, "anchor"), size))
                 .unionByName(whole), "repeats")


def remove_repeats(docs: DataFrame, size: int = 20) -> DataFrame:
    """Remove each word in a passage of ``size`` words that also starts earlier: (doc_id, text, n_words, n_removed).

    ``text`` holds the kept words, unchanged and joined by one space.  Passages
    are judged on the input, not on what is left.  A NULL text has no words.  A
    document with a NULL doc_id is returned with all its words and is no one's
    earlier copy; rows that repeat a doc_id count as one document.
    """
    cuts = (repeated_passages(docs, size).groupBy(F.col("doc_id").alias("cut_id"))
            .agg(F.collect_list(F.struct("start", F.coalesce("passages", F.lit(-1)).alias("passages"))).alias("cuts")))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, removed = [], [], []
            for text, cuts in zip(batch.column(1), batch.column(2), strict=True):
                words = (text.as_py() or "").encode().split()
                gone = np.zeros(len(words), bool)
                for cut in cuts.as_py() or ():
                    passages = cut["passages"] if cut["passages"] >= 0 else len(words) - size + 1
                    if passages > 0:
                        gone[cut["start"]:cut["start"] + passages + size - 1] = True
                counts.append(len(words))
                removed.append(int(gone.sum()))
                if removed[-1]:
                    words = [word for word, cut in zip(words, gone.tolist(), strict=True) if not cut]
                texts.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), pa.array(counts, pa.int64()),
                 pa.array(removed, pa.int64())], ["doc_id", "text", "n_words", "n_removed"])

    return docs.select("doc_id", "text").join(cuts, F.col("doc_id") == F.col("cut_id"), "left").select(
        "doc_id", "text", "cuts").mapInArrow(remove, f"doc_id {kind}, text string, n_words long, n_removed long")
